"""The filter audit against a run of every order, document by document."""

import random
from collections import Counter
from itertools import permutations

from staylens.llm.filter_audit import audit_filters
from tests.llm.conftest import SCHEMA, rows_of

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """The filters that each row fails, straight from their definitions."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [w for w in text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        ids = [r[0] for r in rows if (r[1] or "") == text and r[0] is not None]
        copied = any(doc_id is None or i < doc_id for i in ids)
        out.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": copied,
        })
    return out


def audit(rows, labels):
    """All orders applied one after another."""
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    failed, found, shapley = failures(rows), {}, Counter()
    for part in {r[3] or "" for r in rows}:
        here = [i for i, r in enumerate(rows) if (r[3] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(here)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                shapley[part, f] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(failed[i][f] for i in here) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in here),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def made_up_rows(rng, odd_texts):
    """Made-up texts on both sides of every threshold, with copies, repeated rows and rows without an id or source."""
    texts = list(odd_texts)
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([150, 199, 200, 260]))]
        words[0] = rng.choice(["plain", "A" * rng.choice([5, 60]), "50%"])
        texts.append(rng.choice(["\t", " ", "\n \r"]).join(words))
    rows = rows_of(texts + rng.sample(texts, 20))
    rows += rows[:3] + [(None, texts[-1], None, None, None), (None, "alone", None, None, 5)]
    return [r if i % 7 else (*r[:3], None, r[4]) for i, r in enumerate(rows)]


def result(spark, rows, labels, **columns):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(columns)
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len({r[:3] for r in found})
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_equals_all_orders_applied(spark, odd_texts):
    from pyspark.sql import functions as F

    rng = random.Random(5)
    rows = made_up_rows(rng, odd_texts)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in rows] + [(10**6, 1, 1), (None, 1, 1)]
    assert result(spark, rows, labels, failed=F.lit("x"), part=F.lit(1)) == audit(rows, labels)


def test_empty_tables(spark):
    assert result(spark, [], []) == {}
    one = result(spark, [(1, "One word", "en", "a", 8)], [])
    assert len(one) == 600 and {v[0] for v in one.values()} == {0, 1}
