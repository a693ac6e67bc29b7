"""Quality rules kept as a ledger of failure bits.

Every document is measured once and every rule evaluated once: the ledger stores the
measurements and a bitmask of failed rules.  Policies are versioned sets of rules.  Applying
one, or asking what a rule contributes to it, reads the ledger only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.words import Words, window_hashes, words_of

MEASURES = ("n_words", "word_chars", "n_letter_words", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_upper", "n_lower")

# Each rule's condition for failure, over the measurements.  A rule's bit is its place here,
# so new rules go to the end and none is removed.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 30 * n_words",
    "words_without_letters": "100 * n_letter_words < 80 * n_words",
    "capitals": "n_upper > n_lower",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
# The rules that reject a document, by version.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    # Repeated lines alone do not reject: good pages repeat headings and captions.
    2: ("few_words", "repeated_phrases", "symbols", "words_without_letters", "capitals", "word_length"),
}

_SYMBOL, _UPPER, _LOWER, _LETTER = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LOWER[97:123] = True
# Bytes from 128 on belong to letters of other alphabets, nearly always.
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set from each bound to the next."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated_words(hashes: np.ndarray) -> int:
    """Words covered by three-word windows (given as hashes) that occur twice or more."""
    order = np.sort(hashes)
    if not len(order) or not (order[1:] == order[:-1]).any():
        return 0
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = np.concatenate((counts[which] > 1, [False, False]))
    return int(np.count_nonzero(twice | np.roll(twice, 1) | np.roll(twice, 2)))


def _measures(words: Words, text_bounds: np.ndarray) -> dict[str, np.ndarray]:
    data, n_words = words.data, np.diff(words.offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    windows, bounds = window_hashes(words, 3)
    lines = [[line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
             for a, b in zip(text_bounds[:-1], text_bounds[1:])]
    return {
        "n_words": n_words,
        "word_chars": _between(_FIRST_BYTE[data] & inside, text_bounds),
        "n_letter_words": _between(letters[words.ends] > letters[words.starts], words.offsets),
        "n_symbols": _between(_SYMBOL[data], text_bounds),
        "n_lines": np.array([len(x) for x in lines]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": np.array([_repeated_words(windows[a:b]) if n > 3 else 0
                                    for a, b, n in zip(bounds[:-1], bounds[1:], n_words)]),
        "n_upper": _between(_UPPER[data], text_bounds),
        "n_lower": _between(_LOWER[data], text_bounds),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and the measurements of each whole text; a null text measures 0 throughout."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1)):
                found = _measures(words, words.text_bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(words)),
                     *(pa.array(found[name].astype(np.int64)) for name in MEASURES)], names=[id_col, *MEASURES])

    schema = T.StructType().add(id_col, docs.schema[id_col].dataType)
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(id_col, text).mapInArrow(run, schema)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements and ``failures``, a bitmask with the bit of each failed rule set."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, id_col, text).withColumn("failures", failures.cast("long"))


def policy_mask(version: int) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with ``kept``: whether a document passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    The latter would be kept without the rule.  Documents are first counted by bitmask, so
    the number of rows that meet does not grow with the corpus.
    """
    mask = policy_mask(version)
    counts = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count())
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[version]])
    return (counts.withColumn("rule", F.explode(rules))
            .groupBy("rule.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("rule.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("rule.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))
