"""Conversation repair, text fingerprints and the dataset manifest against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import chunk_prints, manifest
from orderlens.llm.conversation_repair import cheapest_edits, compressed, repair_conversations, rule_tables
from tests.llm import plain

CHAT = "conv_id long, turn long, role string, text string, symbol string, conversation string"


def made_up_chats() -> list[tuple]:
    """Chat turns that are made up: random roles, blank, repeated and unfinished messages, and null turns."""
    draw = random.Random(3)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Yes.", "No", "a Yes.", "a No.", " \n", "", "Why?", "So!\n", None]
    rows = [(n % 40, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts), None, "x") for n in range(300)]
    rows += [(100, n, "assistant" if n % 2 else "user", f"Message {n}.", None, "x") for n in range(700)]  # a long one
    return [*rows, (None, 1, "user", "Hello.", None, None), (None, 2, "assistant", "Hello.", None, None), rows[0]]


def test_repairs_equal_shortest_paths(spark):
    rows = made_up_chats()
    chats = defaultdict(list)
    for name, turn, role, text, *_ in rows:
        chats[name].append((turn, " " if role is None else role, " " if text is None else text))
    report, repaired = repair_conversations(spark.createDataFrame(rows, CHAT))
    said = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda r: r.place):
        said[row.conv_id].append((row.role, row.text))
    got = {row.conv_id: (*row[1:], said[row.conv_id]) for row in report.collect()}
    assert got == {name: plain.repaired(messages) for name, messages in chats.items()}


def test_conversations_lie_together_and_in_order(spark):
    _, repaired = repair_conversations(spark.createDataFrame(made_up_chats(), CHAT))
    rows = [(row.part, row.conv_id, row.place) for row in repaired.withColumn("part", F.spark_partition_id()).collect()]
    for before, after in zip(rows, rows[1:]):
        assert after[2] == (before[2] + 1 if before[:2] == after[:2] else 0)
    assert len({row[:2] for row in rows}) == len({row[1] for row in rows})


def test_no_messages_need_no_repair(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], CHAT))
    assert report.count() == 0 and repaired.count() == 0


def test_rules_change_no_repair():
    draw = random.Random(4)
    rules = {"C": "ua", "D": "CC", "E": "Da", "F": "Ux"}
    with_rules, without = rule_tables(rules), rule_tables({})
    for _ in range(300):
        symbols = "".join(draw.choices("suaxSUAX15", [1, 8, 8, 1, 1, 1, 1, 1, 1, 1], k=draw.randrange(40)))
        assert cheapest_edits(compressed(symbols, rules), with_rules) == cheapest_edits(symbols, without)


def test_fingerprints_of_edited_texts():
    draw = random.Random(5)

    def prose(words: int) -> str:
        return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(words))

    for words in (12, 300, 40_000):
        text, other = prose(words), prose(words)
        cut = len(text) // 2
        one, edited, moved, apart = chunk_prints.text_prints(
            [text, text[:cut] + "An edit." + text[cut:], other[:len(text) // 5] + text, other])
        assert chunk_prints.print_likeness(one, edited) > 0.5 and chunk_prints.print_likeness(one, moved) > 0.5
        assert chunk_prints.print_likeness(one, apart) < 0.25
        assert chunk_prints.text_prints([text]) == [one]  # alone or among others


def test_likeness_is_an_edit_distance():
    draw = random.Random(6)

    def distance(a: list[str], b: list[str]) -> int:
        row = list(range(len(b) + 1))
        for n, x in enumerate(a, 1):
            last, row[0] = row[0], n
            for m, y in enumerate(b, 1):
                last, row[m] = row[m], last if x == y else 1 + min(row[m], row[m - 1])
        return row[-1]

    for _ in range(200):
        a, b = ([draw.choice("abcd") * 2 for _ in range(draw.randrange(1, 90))] for _ in range(2))
        want = 1 - distance(a, b) / (len(a) + len(b))
        assert chunk_prints.print_likeness(f"5:{''.join(a)}:x", f"5:{''.join(b)}:y") == pytest.approx(want)
        assert chunk_prints.print_likeness(f"5:zz:{''.join(a)}", f"6:{''.join(b)}:y") == pytest.approx(want)
    assert chunk_prints.print_likeness("5:aa:aa", "7:aa:aa") == 0


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " ", "x", "\0\0", "é" * 9, "x" * 3_000_000, "ab " * 400_000]
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts + texts)], "doc_id long, text string")
    found = {row.doc_id: row.p for row in docs.select("doc_id", chunk_prints.text_fingerprint(F.col("text")).alias("p")).collect()}
    assert all(found[n] == found[n + len(texts)] for n in range(len(texts))) and found[0] == found[1]
    assert all(0 < len(p) < 1_200 for p in found.values())
    assert docs.limit(0).select(chunk_prints.text_fingerprint(F.col("text"))).count() == 0


@pytest.mark.parametrize("rows", [1, 3, 10, 2_300])
def test_manifest_equals_a_plain_tree(spark, rows):
    given = [(n * 7 % 10_007, "hot" if n % 3 else (None, "", "a", "é")[n % 4], None if n % 5 else "text\n" * (n % 4), None)
             for n in range(rows)]
    docs = spark.createDataFrame(given, "doc_id long, source string, text string, path string")
    made = manifest.build_manifest(docs.withColumn("row", F.lit("kept")), ["doc_id", "source", "text"], carry=("row",))
    checked = made.select("*", manifest.fold_path(F.col("leaf"), F.col("path")).alias("folded"),
                          manifest.fold_path(F.lit("0" * 64), F.col("path")).alias("forged"),
                          manifest.path_digest(F.col("path")).alias("proof"))
    want = {row[0]: found for row, found in plain.manifest([row[:3] for row in given]).items()}
    got = {row.doc_id: row for row in checked.collect()}
    assert {n: (row.leaf, row.subroot, row.root, [tuple(p) for p in row.path]) for n, row in got.items()} == want
    for row in got.values():
        assert row.folded == row.root != row.forged and row.row == "kept"
        assert row.proof == plain.digest("".join(a + b for a, b in row.path))


def test_manifest_of_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, source string")
    rows = manifest.build_manifest(docs, ["doc_id", "source"]).collect()
    assert len(rows) == 4 and len({row.root for row in rows}) == 1
    assert manifest.build_manifest(docs.limit(0), ["doc_id", "source"]).count() == 0
