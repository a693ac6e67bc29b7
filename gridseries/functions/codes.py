"""Production-type codes and their decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Production-type (PSR type) codes and labels of the generation data, B01 to
# B25, spelled exactly as published.  The aggregate codes A03 (Mixed),
# A04 (Generation) and A05 (Load) are intentionally left unmapped.
PRODUCTION_TYPES = {
    "B01": "Biomass",
    "B02": "Fossil Brown coal/Lignite",
    "B03": "Fossil Coal-derived gas",
    "B04": "Fossil Gas",
    "B05": "Fossil Hard coal",
    "B06": "Fossil Oil",
    "B07": "Fossil Oil shale",
    "B08": "Fossil Peat",
    "B09": "Geothermal",
    "B10": "Hydro Pumped Storage",
    "B11": "Hydro Run-of-river and poundage",
    "B12": "Hydro Water Reservoir",
    "B13": "Marine",
    "B14": "Nuclear",
    "B15": "Other renewable",
    "B16": "Solar",
    "B17": "Waste",
    "B18": "Wind Offshore",
    "B19": "Wind Onshore",
    "B20": "Other",
    "B21": "AC Link",
    "B22": "DC Link",
    "B23": "Substation",
    "B24": "Transformer",
    "B25": "Energy storage",
}


def code_map(codes: dict[str, str] | None = None) -> Column:
    """The code dictionary as a literal map column (constant-folded by Catalyst)."""
    codes = PRODUCTION_TYPES if codes is None else codes
    return F.create_map(*[F.lit(part) for pair in codes.items() for part in pair])


def decode_production_type(code: Column | str, codes: dict[str, str] | None = None) -> Column:
    """Label of a production-type code; exact, case-sensitive match, else null."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code.isNotNull(), F.try_element_at(code_map(codes), code))


def is_mapped_code(code: Column | str, codes: dict[str, str] | None = None) -> Column:
    """True when the code has a label; false for unknown codes and null."""
    return F.coalesce(decode_production_type(code, codes).isNotNull(), F.lit(False))
