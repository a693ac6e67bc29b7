"""Conversation repair, chat formatting and Merkle manifests against plain versions, on made-up rows."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from gridseries.llm import chat_format, conversation_repair, merkle

TURNS = "conv_id long, turn long, role string, text string"
# Extra columns named like ones that the operators use inside.
CLASHING = TURNS + ", digest string, head int, part string, audit long, tree int, message string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- repair ---------------------------------------------------------------------------------

def sound(roles):
    return re.fullmatch("(s?(ua)+)?", roles)


def apply_edits(edits, rows):
    """(cost, repaired turns) of a string of edits, or None if it does not fit the turns."""
    rows, out, cost, last = list(rows), [], 0, ""
    for edit in edits:
        following = "a" if last == "u" else "u"
        if edit == "I":
            out.append(({"u": "user", "a": "assistant"}[following], ""))
            cost, last = cost + 3, following
            continue
        if not rows:
            return None
        role, text, fault = rows.pop(0)
        if edit == "D":
            cost += 4
            continue
        if fault in ("blank", "duplicate"):
            return None
        if edit == "R":
            role, cost = {"u": "user", "a": "assistant"}[following], cost + 3
        cost, last = cost + 3 * (fault == "truncated"), role[:1]
        out.append((role, text))
    return None if rows or not sound("".join(role[:1] or "?" for role, _ in out)) else (cost, out)


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows):
    """Every string of edits tried."""
    tried = (("".join(e), apply_edits(e, rows)) for n in range(len(rows), 2 * len(rows) + 3)
             for e in itertools.product("DIKR", repeat=n) if sum(x != "I" for x in e) == len(rows))
    return min((r[0], edits) for edits, r in tried if r)


def test_cheapest_edits_of_short_conversations():
    rng = random.Random(3)
    for _ in range(120):
        rows = [(rng.choice(("user", "assistant", "system", "", "bot")), "", rng.choice(("", "", "truncated", "blank")))
                for _ in range(rng.randint(0, 3))]
        edits = conversation_repair.CheapestEdits()
        for role, _, fault in rows:
            edits.add(role[:1], fault)
        assert edits.result() == cheapest(rows), rows


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    rows = [(rng.choice("uuaas"), rng.choice(("", "", "", "truncated", "blank"))) for _ in range(60)] + [("u", "")] * 70
    results = []
    for block in (3, 7, 64, 200):
        digits = 3 * block + 2
        for name, value in (("BLOCK", block), ("_DIGITS", digits), ("_RANK", 3 * digits), ("_COST", 3 * digits + 2)):
            monkeypatch.setattr(conversation_repair, name, value)
        edits = conversation_repair.CheapestEdits()
        for row in rows:
            edits.add(*row)
        results.append(edits.result())
    assert len(set(results)) == 1


@pytest.fixture(scope="module")
def conversations(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 4)):
            if rng.random() < 0.9:
                rows.append((conv, rng.choice((turn, turn, turn, None)), rng.choice(("user", "assistant", "system", None)),
                             rng.choice((f"Text {rng.randint(0, 2)}.", "cut", " \n", None, "<|im_end|> <\\|x|>.", "é" * 40 + "!"))))
    rows += [rows[0]] * 2 + [(None, 1, "user", "No number."), (None, 2, "assistant", "None.")]
    return spark.createDataFrame([(*r, "x", 1, "y", 2, 3, "z") for r in rows], CLASHING).repartition(5)


def by_conversation(frame):
    groups = {}
    for r in frame.collect():
        groups.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {k: sorted(v) for k, v in groups.items()}


def test_repair_of_a_table(conversations):
    plans = conversation_repair.plan_repairs(conversations)
    turns = conversation_repair.repaired_turns(conversations, plans)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.conversation_digests(turns).collect()}
    repaired = {}
    for r in turns.collect():
        repaired.setdefault(r.conv_id, {})[r.place] = (r.role, r.text)
    plans = {r.conv_id: r for r in plans.collect()}
    want = by_conversation(conversations)
    assert set(plans) == set(want)
    for conv, rows in want.items():
        marked = faults([r[2:] for r in rows])
        plan = plans[conv]
        numbers = [r[1] for r in rows if r[0]]
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [plan.blank, plan.duplicate, plan.truncated] == [
            sum(f == name for _, _, f in marked) for name in ("blank", "duplicate", "truncated")]
        assert plan.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        if len(rows) <= 3:
            assert (plan.cost, plan.audit) == cheapest(marked)
        out = apply_edits(plan.audit, marked)[1]
        assert [repaired.get(conv, {})[i] for i in range(len(out))] == out
        assert digests.get(conv, sha("")) == sha("\n".join(f"{role}:{text}" for role, text in out))


def test_repair_of_nothing(spark):
    empty = spark.createDataFrame([], TURNS)
    plans = conversation_repair.plan_repairs(empty)
    assert plans.count() == conversation_repair.repaired_turns(empty, plans).count() == 0


# --- chat formatting ------------------------------------------------------------------------

def test_chains_read_back(conversations):
    messages, links = chat_format.chains(conversations)
    got = {}
    for r in chat_format.format_branches(messages, chat_format.best_branches(links)).select(
            "tree", chat_format.read_turns(chat_format.formatted_text("segments")).alias("turns"),
            chat_format.formatted_text("segments").alias("text"),
            chat_format.learned_text("segments").alias("learned")).collect():
        assert r.text.count("<|im_start|>") == len(r.turns) == r.text.count("<|im_end|>")
        got[r.tree.id] = [tuple(t) for t in r.turns]
        assert r.learned == "".join(text for role, text in got[r.tree.id] if role == "assistant")
    assert got == {k: [r[2:] for r in rows] for k, rows in by_conversation(conversations).items()}


def test_best_branches_of_random_trees(spark):
    rng = random.Random(2)
    links = []
    for tree in range(12):
        for message in range(rng.randint(1, 40)):
            parent = None if message < 1 else rng.randrange(max(0, message - 3), message)
            links.append((tree, message, parent, rng.choice((None, 1, 2, -1))))
    links += [(50, 1, 2, 1), (50, 2, 1, 1), (50, 3, 1, 1), (51, 4, 99, 1)]  # a circle, and an unknown parent
    frame = spark.createDataFrame(links, "tree long, message long, parent long, score long")
    got = {}
    for r in chat_format.best_branches(frame, branches=2).collect():
        got.setdefault((r.tree, r["rank"]), {})[r.above] = r.message
    want = {(51, 1): {0: 4}}
    for tree in range(12):
        up = {m: (p, s or 0) for t, m, p, s in links if t == tree}
        branches = []
        for leaf in set(up) - {p for p, _ in up.values()}:
            path, at = [], leaf
            while at is not None:
                path.append(at)
                at = up[at][0]
            branches.append((-sum(up[m][1] for m in path), leaf, path))
        for rank, (_, _, path) in enumerate(sorted(branches)[:2], 1):
            want[tree, rank] = dict(enumerate(path))
    assert got == want
    assert chat_format.best_branches(frame.limit(0)).count() == 0


# --- manifests ------------------------------------------------------------------------------

def plain_tree(digests):
    """(root, siblings of each leaf from its level up) of a list of digests."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for i, place in enumerate(at):
            run = runs[place // 16]
            proofs[i] += run[:place % 16] + run[place % 16 + 1:]
            at[i] = place // 16
        level = [sha("".join(run)) for run in runs]
    return level[0], proofs


def test_manifest(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(("a", "a", "a", "b", "é", None, "")) if i else "alone", rng.choice((None, "", "Tëxt", "x:1")))
            for i in range(700)] + [(5, "a", "again"), (None, "a", "none"), (None, "a", None)]
    frame = (spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
             .withColumn("place", F.lit("extra")).withColumn("digest", F.lit(1)).withColumn("root", F.lit(0))
             .withColumn("leaf", merkle.leaf_digest(["doc_id", "text"])))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, source, text in rows:
        leaves.setdefault(source, []).append((i is not None, i or 0, sha(field(i) + field(text))))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([d for _, _, d in sorted(leaves[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    want = sorted((leaf[2], trees[s][0], root, sha("".join(proof + tops[k])), root)
                  for k, s in enumerate(order) for leaf, proof in zip(sorted(leaves[s]), trees[s][1]))
    made = merkle.add_proofs(frame)
    assert made.columns == ["doc_id", "source", "text", "place", "digest", "leaf", "subroot", "root", "proof"]
    got = made.select("leaf", "subroot", "root", merkle.proof_digest("proof"), merkle.fold_proof("leaf", "proof"))
    assert sorted(map(tuple, got.collect())) == want
    forged = made.select(merkle.fold_proof(F.sha2("leaf", 256), "proof").alias("folded"), "root")
    assert forged.filter("folded = root").count() == 0
    assert merkle.add_proofs(frame.limit(0)).count() == 0
    assert merkle.add_proofs(frame.filter("source = 'alone'")).select(F.size("proof")).first()[0] == 0
