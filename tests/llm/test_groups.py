"""Near-duplicates, fingerprints and quotations against brute force."""

import hashlib
import random
import re

import numpy as np

from staylens.llm.chunk_signatures import compare_with_next, fingerprint
from staylens.llm.near_duplicates import drop_near_duplicates, estimate, near_duplicate_groups, sketch
from staylens.llm.quoted_replies import _lines, link_quotations, quoted_units, written_keys
from staylens.llm.shingles import shingle_set
from tests.llm.conftest import prose


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(texts, size, percent):
    sets = [plain_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def test_groups_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(12)
    texts = list(odd_texts)
    for _ in range(12):
        base = prose(rng, rng.choice([3, 30, 120, 400]))
        texts += [base, base.upper(), *(edited(rng, base, rng.choice([0.01, 0.02, 0.05])) for _ in range(8))]
    # A chain whose ends are unlike: each text moves on by a few words.
    words = prose(rng, 400).split(" ")
    texts += [" ".join(words[k * 8:k * 8 + 200]) for k in range(20)]
    sets, group = plain_groups(texts, 3, 85)
    found = {r.doc_id: r for r in near_duplicate_groups(make_docs(texts), 3, 85).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_one_document_of_each_group_stays(make_docs):
    rng = random.Random(4)
    base = prose(rng, 300)
    docs = make_docs([base, edited(rng, base, 0.01), prose(rng, 300), None]).union(make_docs([base]))
    kept = drop_near_duplicates(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert near_duplicate_groups(make_docs([])).count() == 0


def test_different_texts_with_one_id_both_stay(make_docs):
    rng = random.Random(11)
    base, other = prose(rng, 300), prose(rng, 300)
    docs = make_docs([base, edited(rng, base, 0.01)]).union(make_docs([other, base], first=1).where("doc_id = 1"))
    assert sorted((r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()) == [(0, base), (1, other)]


def test_likeness_is_estimated_from_registers():
    rng = np.random.default_rng(2)
    for share in (0.3, 0.8, 0.95):
        sets = []
        for _ in range(60):
            common, n = rng.integers(0, 2**63, 500, dtype=np.uint64), int(500 * (1 - share) / share / 2)
            sets += [np.concatenate([common, rng.integers(0, 2**63, n, dtype=np.uint64)]) for _ in range(2)]
        marks, n = sketch(sets), np.array([len(s) for s in sets])
        assert abs(estimate(marks[::2], marks[1::2], n[::2], n[1::2]).mean() - share) < 0.02


def test_shingle_sets_tell_words_apart():
    assert len(shingle_set("ab ba aab aba baa abb a b", 1)) == 8
    assert np.array_equal(shingle_set("One two\tTHREE four", 3), shingle_set("one TWO three\n\nfour ", 3))
    assert len(shingle_set("É é", 1)) == 2  # only A-Z lose their case


def test_fingerprints_of_edited_and_next_documents(make_docs, odd_texts):
    rng = random.Random(7)
    texts = [*odd_texts, *(prose(rng, n) for n in (5, 60, 400, 900, 900, 2000))]
    texts.append(texts[-1])
    found = {r.doc_id: r for r in compare_with_next(make_docs(texts).repartition(5)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        new = text[:len(text) - half] + after[:half]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(new))
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if new == text:
            assert r.near_edited == 1
    long = [found[i] for i in range(len(odd_texts) + 2, len(texts) - 2)]
    assert all(r.near_edited > 0.35 and r.near_edited > r.near_next + 0.2 for r in long)
    assert found[len(texts) - 2].near_next == 1
    assert compare_with_next(make_docs([])).count() == 0
    assert compare_with_next(make_docs(["only one"])).first().near_next == 1


def test_signatures_stay_short():
    # A made-up text with a boundary at nearly every character, and ordinary ones.
    rng = random.Random(12)
    texts = ["6D" * 50_000, *(prose(rng, rng.randrange(10, 3000)) for _ in range(50)), *(x * 20_000 for x in ("ab", "0", "é", "xyz "))]
    for text in texts:
        size, *signatures = fingerprint(text).split(":")
        assert int(size) * 64 >= len(text.encode()) and all(1 <= len(s) <= 64 for s in signatures)


def test_next_documents_across_many_ranges(make_docs):
    rng = random.Random(13)
    texts = [prose(rng, 40) for _ in range(300)]
    wide, narrow = (compare_with_next(make_docs(texts), size).orderBy("doc_id") for size in (10**9, 2000))
    assert wide.collect() == narrow.collect()


def test_repeated_and_null_ids_keep_their_rows(spark, make_docs):
    docs = make_docs(["a b c", "d e f"]).union(make_docs(["a b c", "x"])).union(
        spark.createDataFrame([(None, "null id", "en", "s", 1)] * 2, make_docs([]).schema))
    assert compare_with_next(docs).count() == 6
    assert near_duplicate_groups(docs).count() == 6


def quote(text):
    return "\n".join("> " + x for x in text.split("\n"))


def test_quotations_rebuild_conversations(spark):
    # Made-up messages: three threads, one with a branch, one with a repeated first message.
    first, second = "Can we meet?\nOn Monday.", "Yes, at ten."
    third = "Fine."
    messages = [
        (1, first), (2, f"{quote(first)}\n\n{second}"), (3, f"> >  can we MEET? On\n> > Monday.\n> {second}\n{third}"),
        (4, f"{second}".replace("Yes", "No") + "\n" + quote(first)), (10, "Another topic"), (11, "Another topic"),
        (12, f"{quote('Another topic')}\nreply"), (20, "> words nobody wrote\nhello"), (21, None), (22, ""), (22, ""), (None, "lost"),
    ]
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    found = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in rows}
    assert len(rows) == 10
    assert found[1] == (1, None, 0, first) and found[2] == (1, 1, 1, second) and found[3] == (1, 2, 2, third)
    assert found[4] == (1, 1, 1, "No, at ten.") and found[12] == (10, 10, 1, "reply")
    assert found[20] == (20, None, 0, "hello") and found[21] == (21, None, 0, "") and found[11][0] == 11


def test_long_threads(spark):
    messages, last = [(0, "start")], "start"
    for i in range(1, 70):
        own = f"message number {i}"
        messages.append((i, f"{quote(last)}\n{own}"))
        last = own
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert all((r.conversation_id, r.depth) == (0, r.message_id) for r in rows)


def test_parts_of_messages_are_found(spark):
    # Made-up messages: replies quote a paragraph, a line, or two messages in turn.
    plan = "The hall is free on Monday.\n\nWho brings the chairs?\nWho brings the tables?"
    messages = [
        (1, plan), (2, "> Who brings the chairs?\n> Who brings the tables?\nI do."), (3, "> Who brings the tables?\nNot me."),
        (4, "> The hall is free on Monday.\nGood.\n> Who brings the chairs?\nAnn."),
        (5, "Lunch is at noon in the garden."), (6, "> I do.\nThank you.\n> Lunch is at noon in the garden.\nI shall be there."),
    ]
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: 1, 3: 1, 4: 1, 5: None, 6: 5}
    assert {r.message_id: r.text for r in rows}[4] == "Good.\nAnn."


def test_deep_quotes_tell_threads_apart(spark):
    # Made-up threads that differ in their first message only.
    messages = []
    for i in range(20):
        thread = [f"Is room {i} free?", "Yes.", "Thanks.", "Welcome.", "Bye."]
        for k in range(len(thread)):
            text = thread[0]
            for answer in thread[1:k + 1]:
                text = quote(text) + "\n" + answer
            messages.append((k * 100 + i, text))
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert len(rows) == 100 and all((r.conversation_id, r.depth) == (r.message_id % 100, r.message_id // 100) for r in rows)


def test_lines_that_name_a_writer_go(spark):
    # Made-up messages as mail programs write them; the last two have a colon of their own.
    first = "Can we meet on Monday?"
    messages = [
        (1, first), (2, f"On Monday, Ann wrote:\n{quote(first)}\n\nYes, at ten."),
        (3, f"Fine.\n\nOn Tue, 2 Jan 2024 at 10:15, Bob Lee\n<bob@example.com> wrote:\n\n> Yes, at ten."),
        (4, f"Am 02.01.2024 um 10:15 schrieb Ann Lee:\n> On Monday, Ann wrote:\n{quote(quote(first))}\n> Yes, at ten.\nGut."),
        (5, f"I have two questions:\n{quote(first)}\nWhere?"), (6, "She wrote:\nnothing."),
    ]
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: (r.parent_id, r.text) for r in rows} == {
        1: (None, first), 2: (1, "Yes, at ten."), 3: (2, "Fine."), 4: (2, "Gut."),
        5: (1, "I have two questions:\nWhere?"), 6: (None, "She wrote:\nnothing.")}


def test_random_threads_are_restored(spark):
    # Made-up threads: every reply quotes all of what it answers, or one paragraph of it.
    rng = random.Random(21)
    own, full, parent = {}, {}, {}
    for i in range(400):
        own[i] = "\n\n".join(prose(rng, rng.randrange(3, 20)) for _ in range(rng.randrange(1, 4)))
        parent[i] = rng.randrange(i) if i and rng.random() < 0.9 else None
        if parent[i] is None:
            full[i] = own[i]
            continue
        quoted = rng.choice([full[parent[i]], rng.choice(own[parent[i]].split("\n\n"))])
        writer = rng.choice(["", "On 3 May 2024, somebody wrote:\n"])
        full[i] = rng.choice([f"{writer}{quote(quoted)}\n\n{own[i]}", f"{own[i]}\n\n{writer}{quote(quoted)}"])
    rows = link_quotations(spark.createDataFrame(list(full.items()), "message_id long, text string")).collect()

    def top(i):
        return i if parent[i] is None else top(parent[i])

    assert {r.message_id: (r.parent_id, r.conversation_id, r.text) for r in rows} == {i: (parent[i], top(i), own[i].strip()) for i in own}


def test_keys_grow_with_the_text():
    # A made-up thread of 60 levels in one message.
    def keys(lines_a_level):
        text = "\n".join("> " * level + f"line {level} {i}" for level in range(60) for i in range(lines_a_level))
        lines = _lines(text)
        return len(written_keys(lines)) + len(quoted_units(lines))

    assert keys(400) < 4 * keys(100) + 100 and keys(100) < 100 * 40
