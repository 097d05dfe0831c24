"""Find secrets in texts with one automaton for all rules.

The rules' patterns are compiled into a single transition table, which reads every byte once
and tells which rules match between two bytes that end any match. Only there a rule's own
expression is run, for the exact ends of its matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import offsets_of, text_bytes, text_slices
from shiftlake.llm.automaton import compile_patterns, hits_by_lane

LANE_BYTES = 256
# Without a byte that ends any match for so long, a stretch is left to the rules' own expressions:
# the automaton is fast only while many lanes advance together.
LONG_LANE = 4096
# Tail characters that the automaton counts; a rule's own expression counts the rest. Counters
# of several rules that run at once would multiply its states.
COUNTED = 6


class Rule(NamedTuple):
    """``head`` and then as many ``tail`` characters as there are, but ``least`` of them.

    The match of a ``block`` rule is a key's first line; the span goes on to the key's end.
    """

    kind: str
    head: str
    tail: str
    least: int
    block: bool = False


def either_case(text: str) -> str:
    """A pattern that matches the ASCII letters of ``text`` in either case."""
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in text)


RULES = (
    Rule("assign", f"(?:{either_case('password|passwd|secret|token|api_?key')})[\"']? *[:=] *[\"']?", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("jwt", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.]", "[A-Za-z0-9_-]", 8),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY----", "-", 1, block=True),
)
# Between a key's lines: line ends, also escaped ones, with indents, quotes and the like.
_BREAK = rb"(?:[\s\"'+,>#*]|\\+[nrt])++"
# A key without a last line: header fields, then runs of base64 that end their line or are long.
KEY_LINES = re.compile(
    rb"(?:" + _BREAK + rb"(?:Proc-Type|DEK-Info|Version|Comment|Subject): [^\r\n\\]*+)*+"
    rb"(?:" + _BREAK + rb"(?:[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?=[ \t\"',+]*+(?:[\r\n\\]|\Z))))*+"
)


def _machine(rules: tuple[Rule, ...]) -> dict[str, np.ndarray]:
    return compile_patterns([f"{r.head}{r.tail}{{{min(r.least, COUNTED)}}}" for r in rules])


def block_end(text: bytes, start: int, end: int) -> int:
    """Where the key ends whose first line is ``text[start:end]``: behind its last line, or its base64."""
    following = text.find(b"-----BEGIN ", end)
    last = text[start:end].replace(b"BEGIN", b"END", 1).rstrip(b"-") + b"-----"
    at = text.find(last, end, following if following >= 0 else len(text))
    return at + len(last) if at >= 0 else KEY_LINES.match(text, end).end()


def find_spans(machine: dict, rules: tuple[Rule, ...], data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, rule, end) of all matches in each text, in order, counted in code points."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    # Cut behind the first such byte of every LANE_BYTES, and between texts.
    resets = np.flatnonzero(machine["resets"][data])
    cuts = resets[np.unique(resets // LANE_BYTES, return_index=True)[1]] + 1
    bounds = np.unique(np.concatenate([cuts, offsets]))
    starts, lengths = bounds[:-1], np.diff(bounds)
    hits = np.full(len(lengths), (1 << len(rules)) - 1)
    short = lengths <= LONG_LANE
    hits[short] = hits_by_lane(machine, data, starts[short], lengths[short])
    lanes = np.flatnonzero(hits)
    if not len(lanes):
        return found
    exact = [re.compile(f"{r.head}({r.tail}+)".encode()) for r in rules]
    before = offsets_of((data & 0xC0) != 0x80)  # code points before each byte
    texts = np.searchsorted(offsets, starts[lanes], "right") - 1
    whole, held = b"", -1
    for lane, text in zip(lanes.tolist(), texts.tolist()):
        begin = int(starts[lane])
        part = data[begin : begin + lengths[lane]].tobytes()
        for k, (rule, pattern) in enumerate(zip(rules, exact)):
            if hits[lane] >> k & 1:
                for match in pattern.finditer(part):
                    if len(match[1]) >= rule.least:
                        start, end = begin + match.start(), begin + match.end()
                        if rule.block:
                            first = int(offsets[text])
                            if held != text:
                                whole, held = data[first : offsets[text + 1]].tobytes(), text
                            end = first + block_end(whole, start - first, end - first)
                        low, high = before[[start, end]] - before[offsets[text]]
                        found[text].append((int(low), k, int(high)))
    for spans in found:
        spans.sort()
    return found


def find_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``found``, an array of (kind, start, end) in code points, ordered by start.

    Matches of a rule don't overlap; those of different rules may. A null or empty text has none.
    """
    shared = df.sparkSession.sparkContext.broadcast(_machine(rules))
    names = [r.kind for r in rules]
    plain = [tuple(r) for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tuple(Rule(*r) for r in plain)
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                found = find_spans(shared.value, own, *text_bytes(part.column(1)))
                spans = [{"kind": names[k], "start": a, "end": b} for spans in found for a, k, b in spans]
                kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
                at = offsets_of(np.array([len(s) for s in found])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(at), pa.array(spans, kind))], ["key", "found"])

    chosen = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {chosen.schema['key'].dataType.simpleString()}, found array<struct<kind:string,start:bigint,end:bigint>>"
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def mask_secrets(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with every match in ``text`` replaced by its kind in brackets; nulls stay null.

    Of matches that overlap, one mark stands for all, with the kind of the first.
    """
    shared = df.sparkSession.sparkContext.broadcast(_machine(rules))
    place, plain = df.columns.index(text), [tuple(r) for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tuple(Rule(*r) for r in plain)
        for batch in batches:
            for low, high in text_slices(batch.column(place)):
                part = batch.slice(low, high - low)
                texts = part.column(place).to_pylist()
                for row, spans in enumerate(find_spans(shared.value, own, *text_bytes(part.column(place)))):
                    if spans:
                        texts[row] = _masked(texts[row], spans, own)
                columns = list(part.columns)
                columns[place] = pa.array(texts, part.column(place).type)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return df.mapInArrow(run, df.schema)


def _masked(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    out, done = [], 0
    for start, k, end in spans:
        if start >= done:
            out += [text[done:start], f"[{rules[k].kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_report(df: DataFrame) -> DataFrame:
    """Per document: counts of the three common kinds, a hash of their spans, and all spans."""
    base = [r.kind for r in RULES[:3]]
    common = F.filter("found", lambda s: s["kind"].isin(base))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(df).select("doc_id", *map(count, base), F.sha2(written(common), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
