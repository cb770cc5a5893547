"""Cheapest repair of conversations whose turns are faulty or out of order.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message.  What a message allows depends only on
its role and fault, so a conversation is a string of such symbols, and many
conversations share long parts of theirs.  Pairs of symbols that are frequent
over all conversations become rules of a grammar.  Each rule has one table of
the cheapest edits from any state of the role pattern to any other, made from
the tables of its two parts, and a conversation is repaired by its few rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import shared_root

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
MOST_RULES = 128
ROWS_AT_ONCE = 1_000

# One symbol for each role (system, user, assistant, other) and fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suax", "SUAX", "1234", "5678"

# White space that leaves a message blank.
WHITE = " \t\n\u000b\f\r"

# States of the role pattern: nothing yet, after the system's, the user's or the assistant's message.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {"s": {START: AFTER_SYSTEM},
        "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
        "a": {AFTER_USER: AFTER_ASSISTANT}}

# Cheapest (cost, edits) from one state to another; equal costs take the edits that come first in ASCII.
Table = dict[tuple[int, int], tuple[int, str]]


def joined(first: Table, second: Table) -> Table:
    """Cheapest edits over two parts of a conversation in a row.

    Two edit strings of equal cost over the same messages are never prefixes of
    one another, so the lesser one stays the lesser whatever follows.
    """
    found: Table = {}
    for (start, middle), (cost, edits) in first.items():
        for (at, end), (more, further) in second.items():
            if at == middle:
                offer = (cost + more, edits + further)
                found[start, end] = min(found.get((start, end), offer), offer)
    return found


def insertions() -> Table:
    """Insert no message, one or two: more are never needed between two messages."""
    one = {(state, end): (INSERT_COST, INSERT) for role in "ua" for state, end in NEXT[role].items()}
    none = {(state, state): (0, "") for state in range(4)}
    return joined(none | one, none | one)


def message_table(symbol: str) -> Table:
    """Edits of one message with the insertions before it."""
    found: Table = {(state, state): (DELETE_COST, DELETE) for state in range(4)}
    if symbol in SOUND + TRUNCATED:
        extra = TRUNCATED_COST * (symbol in TRUNCATED)
        for role in "ua":
            found |= {move: (REROLE_COST + extra, REROLE) for move in NEXT[role].items()}
        found |= {move: (extra, KEEP) for move in NEXT.get(symbol.lower(), {}).items()}
    return joined(insertions(), found)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Cut sorted batches where the first column changes: (value, whether it is a new one, rows)."""
    last: object = runs  # equals no value
    for batch in batches:
        if not batch.num_rows:
            continue
        encoded = pc.run_end_encode(batch.column(0))
        start = 0
        for end, value in zip(encoded.run_ends.to_pylist(), encoded.values.to_pylist()):
            yield value, last is runs or value != last, batch.slice(start, end - start)
            start, last = end, value


def with_symbols(messages: DataFrame) -> DataFrame:
    """Add each message's symbol; of several faults the first in the order blank, duplicate, truncated counts."""
    letters = F.rtrim("text", F.lit(WHITE))
    before = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    faults = (F.when(letters == "", F.lit(BLANK)).when(F.row_number().over(before) > 1, F.lit(DUPLICATE))
              .when(F.right(letters, F.lit(1)).isin(".", "!", "?"), F.lit(SOUND)).otherwise(F.lit(TRUNCATED)))
    initial = F.substr("role", F.lit(1), F.lit(1))
    roles = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return messages.withColumn("symbol", F.substr(faults, roles, F.lit(1)))


def in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Bring each conversation's messages together and in order; they stream through one task."""
    return messages.repartition("conversation").sortWithinPartitions("conversation", *first, "turn", "role", "text")


def read_symbols(messages: DataFrame) -> DataFrame:
    """(conversation, symbols, gaps): all symbols of a conversation as one text, and the turns that are missing."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[object, str, int]] = []
        kind, current = pa.null(), None
        parts: list[str] = []
        first = last = None
        turns = 0

        def whole() -> tuple[object, str, int]:
            return current, "".join(parts), last - first + 1 - turns if turns else 0

        for name, new, rows in runs(batches):
            kind = rows.column(0).type
            if new:
                if parts:
                    found.append(whole())
                if len(found) >= ROWS_AT_ONCE:
                    yield batch(found, kind)
                    found = []
                current, parts, first, last, turns = name, [], None, None, 0
            parts.append("".join(rows.column(2).to_pylist()))
            for turn in pc.unique(rows.column(1).drop_null()).to_pylist():
                turns += turn != last
                first, last = turn if first is None else first, turn
        if parts:
            yield batch([*found, whole()], kind)

    def batch(found: list[tuple[object, str, int]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, of) for column, of in zip(zip(*found), (kind, pa.string(), pa.int64()))],
            names=["conversation", "symbols", "gaps"])

    kind = messages.schema["conversation"].dataType.simpleString()
    return (in_order(messages).select("conversation", "turn", "symbol")
            .mapInArrow(read, f"conversation {kind}, symbols string, gaps long"))


def compressed(symbols: str, rules: dict[str, str]) -> str:
    """Replace the pair of each rule by its symbol, in the order in which the rules were made."""
    for symbol, pair in rules.items():
        symbols = symbols.replace(pair, symbol)
    return symbols


def learn_rules(sequences: DataFrame) -> dict[str, str]:
    """Replace the pairs that are most frequent over all conversations by new symbols, again and again.

    ``sequences`` has (symbols, n): a text and the number of conversations with
    it.  A round takes several pairs that share no symbol.  It ends when no pair
    occurs twice, or at ``MOST_RULES`` rules; what is left of a conversation
    then stays a longer row of symbols, with the same result.
    """
    rules: dict[str, str] = {}
    while len(rules) < MOST_RULES:
        known = dict(rules)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for symbols, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    short = compressed(symbols, known)
                    for pair in map("".join, zip(short, short[1:])):
                        found[pair] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["pair", "n"])

        pairs = (sequences.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                 .where("n > 1").orderBy(F.desc("n"), "pair").limit(MOST_RULES).collect())
        used: set[str] = set()
        for pair in (row.pair for row in pairs):
            if used.isdisjoint(pair) and len(rules) < MOST_RULES:
                used |= set(pair)
                rules[chr(0xE000 + len(rules))] = pair
        if not pairs:
            break
    return rules


def rule_tables(rules: dict[str, str]) -> dict[str, Table]:
    """The table of every symbol, from the single messages up."""
    tables = {symbol: message_table(symbol) for symbol in SOUND + TRUNCATED + BLANK + DUPLICATE}
    for symbol, (first, second) in rules.items():
        tables[symbol] = joined(tables[first], tables[second])
    return tables


def cheapest_edits(symbols: str, tables: dict[str, Table]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of one conversation.

    The best ways to the four states soon have the same beginning, which is
    set aside, so a long conversation takes time in proportion to its length.
    """
    done: list[str] = []
    ways: Table = {(START, START): (0, "")}
    for table in [*map(tables.__getitem__, symbols), insertions()]:
        ways = joined(ways, table)
        same = commonprefix([edits for _, edits in ways.values()])
        done.append(same)
        ways = {move: (cost, edits[len(same):]) for move, (cost, edits) in ways.items()}
    cost, edits = min(way for (_, end), way in ways.items() if end in (START, AFTER_ASSISTANT))
    return cost, "".join(done) + edits


def find_edits(sequences: DataFrame) -> DataFrame:
    """Add the cheapest repair (cost, audit) to each conversation's symbols."""
    rules = learn_rules(sequences.groupBy("symbols").agg(F.count("*").alias("n")).checkpoint())
    tables = rule_tables(rules)

    @F.arrow_udf("struct<cost: long, audit: string>")
    def repair(column: pa.Array) -> pa.Array:
        short = [compressed(symbols, rules) for symbols in column.to_pylist()]
        best = {symbols: cheapest_edits(symbols, tables) for symbols in set(short)}
        costs, audits = zip(*map(best.__getitem__, short)) if short else ((), ())
        return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                          names=["cost", "audit"])

    return sequences.withColumn("repair", repair("symbols")).select("*", "repair.*").drop("repair")


class Repair:
    """Follows the edits of one conversation through its messages."""

    def __init__(self, name: object, audit: str):
        self.name, self.audit = name, audit
        self.at, self.state, self.count = 0, START, 0

    def message(self, role: str | None, text: str) -> tuple[object, int, str, str]:
        """The next message, with the role that has to follow unless it keeps its own."""
        role = role or ("assistant" if self.state == AFTER_USER else "user")
        self.state = NEXT[role[0]][self.state]
        self.count += 1
        return self.name, self.count - 1, role, text

    def insert(self) -> Iterator[tuple[object, int, str, str]]:
        """The messages to insert here."""
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self.message(None, "")

    def edit(self, role: str, text: str) -> Iterator[tuple[object, int, str, str]]:
        """What becomes of a message, after the insertions before it."""
        yield from self.insert()
        kind = self.audit[self.at]
        self.at += 1
        if kind != DELETE:
            yield self.message(role if kind == KEEP else None, text)


def apply_edits(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired messages; those of a conversation follow one another, in order, in one partition."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, kind = Repair(None, ""), pa.null()
        found: list[tuple[object, int, str, str]] = []
        for name, new, rows in runs(batches):
            kind = rows.column(0).type
            if new:
                found += repair.insert()
                repair, rows = Repair(name, rows.column(2)[0].as_py()), rows.slice(1)
            for role, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                found += repair.edit(role, text)
            if len(found) >= ROWS_AT_ONCE:
                yield batch(found, kind)
                found = []
        found += repair.insert()
        if found:
            yield batch(found, kind)

    def batch(found: list[tuple[object, int, str, str]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, of) for column, of in zip(zip(*found), (kind, pa.int64(), pa.string(), pa.string()))],
            names=["conversation", "place", "role", "text"])

    heads = audits.select("conversation", F.lit(0).alias("message"), F.lit(None).cast("long").alias("turn"),
                          F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = heads.union(messages.select("conversation", F.lit(1), "turn", "role", "text"))
    kind = messages.schema["conversation"].dataType.simpleString()
    return (in_order(rows, "message").select("conversation", "role", "text")
            .mapInArrow(apply, f"conversation {kind}, place long, role string, text string"))


def repair_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find faults and the cheapest repair of every conversation, and carry the repair out.

    Messages are taken by turn (null first), then by role and text.  A message
    can be kept, given another role (cost 1) or deleted (2); empty messages can
    be inserted (5).  Blank and repeated messages have to go, and one that ends
    without a full stop costs 5 if it stays.  A null role or text counts as one
    space, a null conversation is one of its own, and other columns are ignored.

    Returns a report, (id, gaps, blank, duplicate, truncated, illegal, cost,
    audit), and the repaired messages, (id, place, role, text), which lie in
    order in one partition for each conversation.  A conversation's messages
    stream through one task, in memory for its edits only, of one byte each.
    """
    shared_root(messages.sparkSession)
    given = messages.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                            F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                            F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    found = find_edits(read_symbols(with_symbols(given.repartition("conversation"))).checkpoint()).checkpoint()
    roles = F.translate("symbols", TRUNCATED + BLANK + DUPLICATE, SOUND * 3)
    sound_pairs = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    report = found.select(
        F.col("conversation").alias(id_col), "gaps",
        *[F.regexp_count("symbols", F.lit(f"[{kind}]")).cast("long").alias(name)
          for name, kind in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        (F.length("symbols") - 1 - sound_pairs).cast("long").alias("illegal"), "cost", "audit")
    return report, apply_edits(given, found).withColumnRenamed("conversation", id_col)
