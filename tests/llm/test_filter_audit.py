"""The filter audit against a count of every order by hand, on texts made up for the test."""

import re
from itertools import permutations

import pytest

from emberline.llm import filter_audit
from tests.llm.test_corpus import DOCS, ODD, docs_of, prose

LABELS = "doc_id long, quality int, toxic int, lang string"


def by_hand(rows, labels):
    """(part, order, step) -> the counts of that step, from (doc_id, text, part) rows."""
    smallest, found = {}, {}
    for i, t, _ in rows:
        if i is not None:
            smallest[t or ""] = min(smallest.get(t or "", i), i)
    fails = []
    for i, t, part in rows:
        t, words = t or "", re.findall("[^\x20\x09-\x0D]+", t or "")
        own = {x for x, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", t)) > 10 * len(t), re.search("[#$%&*|]", t),
            i is not None and smallest[t] < i)) if bad}
        fails.append((part or "", own, (i, "good") in labels, (i, "toxic") in labels))
    for part in {p for p, *_ in fails}:
        own = [f[1:] for f in fails if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, x in enumerate(order, 1):
                left = [f for f in own if not f[0] & set(order[:step - 1])]
                gone = [f for f in left if x in f[0]]
                total[x] += len(gone)
                found[part, "".join(order), step] = [
                    len(left) - len(gone), len(gone), sum(x in f[0] for f in own) - len(gone),
                    sum(f[0] == {x} for f in own), sum(f[1] for f in gone), sum(f[2] for f in gone)]
        for key in found:
            if key[0] == part:
                found[key].append(total[key[1][key[2] - 1]])
    return found


@pytest.mark.parametrize("limit", [filter_audit.BROADCAST_HASHES, 0])
def test_every_order_matches_a_count_by_hand(spark, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "BROADCAST_HASHES", limit)
    monkeypatch.setattr(filter_audit, "PIECE_ROWS", 3)
    texts = [(i, t, "x") for i, t in ODD] + [(20, " ".join(f"w{i}" for i in range(150)), None)]
    texts += [(30 + i, prose(5, 120) + "#" * (i % 3), ["x", "", None][i % 3]) for i in range(40)]
    texts += [(90, "AAA " * 120, "y"), (90, "AAA " * 120, "y"), (91, "AAA " * 120, "y")]
    docs = spark.createDataFrame([(i, t, p, p, "y", 1, "z") for i, t, p in texts], DOCS)
    labels = spark.createDataFrame([(31, 1, 0, "a"), (90, None, 1, "a"), (90, 1, None, "a"), (None, 1, 1, "a"), (5, 0, 0, "a")], LABELS)
    marks = {(31, "good"), (90, "good"), (90, "toxic")}
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
           for r in filter_audit.audit_filters(docs, labels, part="root").collect()}
    expected = by_hand([(i, t, p) for i, t, p in texts], marks)
    assert len(got) == 3 * 600 and got == expected


def test_no_documents(spark):
    labels = spark.createDataFrame([(1, 1, 1, "a")], LABELS)
    assert filter_audit.audit_filters(docs_of(spark, []), labels, part="node").count() == 0
