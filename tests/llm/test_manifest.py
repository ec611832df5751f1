"""The dataset manifest against a tree built by hand in Python."""

from __future__ import annotations

import hashlib

import pytest

from tillroll.llm.manifest import verified_manifest

FIELDS = ["doc_id", "lang", "text"]
ROWS = "doc_id long, lang string, text string, received string, root string, tree string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level: list[str], arity: int) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([digest(*level[i : i + arity]) for i in range(0, len(level), arity)])
    return levels


def steps(levels: list[list[str]], place: int, arity: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf's path."""
    found = []
    for level in levels[:-1]:
        first, slot = place // arity * arity, place % arity
        group = level[first : first + arity]
        found.append(("".join(group[:slot]), "".join(group[slot + 1 :])))
        place //= arity
    return found


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_manifest_matches_a_tree_built_by_hand(spark, arity):
    # Made-up rows: one common language, a null one, an empty one, lone rows and a row repeated 30 times.
    rows = [(i, "en", f"text {i}", f"text {i}") for i in range(75)]
    rows += [(100 + i, None, None, None) for i in range(9)] + [(200, "", "é", "e"), (201, "日", "x", "X"), (None, "fr", "", None)]
    rows += [(300, "de", "again", "again")] * 30
    frame = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], ROWS).repartition(5)
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in names:
        own = sorted(((r[0] or -1, leaf(*r[:3]), r) for r in rows if r[1] == name), key=lambda x: x[:2])
        trees[name] = (tree([x[1] for x in own], arity), [x[2] for x in own])
    top = tree([trees[n][0][-1][0] for n in names], arity)
    expected = []
    for k, name in enumerate(names):
        levels, own = trees[name]
        for place, (doc_id, lang, text, received) in enumerate(own):
            proof = steps(levels, place, arity) + steps(top, k, arity)
            folded = leaf(doc_id, lang, received)
            for before, after in proof:
                folded = digest(before, folded, after)
            same = received == text
            assert (folded == top[-1][0]) == same
            expected.append((str(doc_id), leaf(doc_id, lang, text), levels[-1][0], top[-1][0], str(proof), folded, same))
    found = verified_manifest(frame, FIELDS, {"text": "received"}, arity=arity).collect()
    got = [(str(r["doc_id"]), *r[1:4], str([tuple(s) for s in r["proof"]]), *r[5:]) for r in found]
    assert sorted(got) == sorted(expected)


def test_a_lone_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, "en", "a", "a", None, None, 0)], ROWS)
    found = verified_manifest(one, FIELDS).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in found] == [(leaf(1, "en", "a"),) * 3 + ([], True)]
    assert verified_manifest(one.where("false"), FIELDS).collect() == []
