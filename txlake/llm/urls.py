"""Allow and block rules for URLs, looked up in a sorted array of 64-bit digests.

A rule is a host followed by the beginning of a path, such as ``example.com/en/``.
It fits the host and its subdomains; of all rules that fit, the longest decides,
and among equally long ones the one with the longer host. URLs that no rule
fits are allowed.

Each Python worker maps the array into memory from an unlinked file, so the
system can drop and reread its pages, and looks up all candidates of a batch in
one binary search. Rules whose digest matches are compared in full. A null URL,
or one without ``://``, has an empty host and path and is allowed. Every row
gets its own verdict; extra columns are ignored.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
NO_RULE = "allow"

#: Bytes of rules that a session sends to its executors at most.
MOST_BYTES = 1 << 30

ENTRY = np.dtype([("digest", "<u8"), ("start", "<u8"), ("length", "<u4"), ("allow", "?")])


def digest_array(rules: tuple[tuple[str, str], ...]) -> bytes:
    """The rules' digests in order, with where each one's text lies, and the texts behind them."""
    texts = [r.encode() for r, _ in rules]
    table = np.zeros(len(rules), dtype=ENTRY)
    table["digest"] = [xxhash.xxh64_intdigest(t) for t in texts]
    table["length"] = [len(t) for t in texts]
    table["start"] = np.cumsum(table["length"]) - table["length"] + table.nbytes
    table["allow"] = [v == "allow" for _, v in rules]
    out = np.sort(table, order="digest").tobytes() + b"".join(texts)
    if len(out) > MOST_BYTES:
        raise ValueError(f"the rules take {len(out)} bytes; split them into lists of at most {MOST_BYTES}")
    return out


class RuleArray:
    """A digest array mapped into memory."""

    def __init__(self, content: bytes, n_rules: int):
        self.file = tempfile.TemporaryFile()
        self.file.write(content or b"\0")
        self.file.flush()
        self.bytes = np.memmap(self.file, dtype=np.uint8, mode="r")
        self.table = self.bytes[:n_rules * ENTRY.itemsize].view(ENTRY)
        self.digests = self.table["digest"]

    def verdicts(self, keys: list[bytes]) -> list[bool | None]:
        """For each key whether its rule allows, None without such a rule."""
        out: list[bool | None] = [None] * len(keys)
        if len(self.table) and keys:
            wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
            at, end = np.searchsorted(self.digests, wanted, "left"), np.searchsorted(self.digests, wanted, "right")
            for i in np.flatnonzero(end > at).tolist():
                for entry in self.table[at[i]:end[i]]:
                    if self.bytes[int(entry["start"]):int(entry["start"]) + int(entry["length"])].tobytes() == keys[i]:
                        out[i] = bool(entry["allow"])
        return out


def rule_candidates(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """All rules that would fit, longest first."""
    levels = host.split(".")
    hosts = [".".join(levels[i:]) for i in range(len(levels))]
    found = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in path_lengths if n <= len(path)]
    return [rule for _, _, rule in sorted(found, reverse=True)]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``)."""
    content = pages.sparkSession.sparkContext.broadcast(digest_array(rules))
    n_rules, lengths = len(rules), sorted({len(r) - r.index("/") for r, _ in rules})
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    after = F.expr("if(instr(address, '://') > 0, substring(address, instr(address, '://') + 3), '')")
    rest = F.substring_index(F.substring_index(after, "#", 1), "?", 1)
    parts = pages.select("page_id", url.alias("address")).select("page_id", rest.alias("rest"))
    host = F.translate(F.substring_index("rest", "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = parts.select("page_id", host.alias("host"), F.expr("substring(rest, length(substring_index(rest, '/', 1)) + 1)").alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleArray(content.value, n_rules)
        for batch in batches:
            keys, of = [], []
            for i, (h, p) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                fitting = rule_candidates(h, p, lengths)
                keys += fitting
                of += [i] * len(fitting)
            rule: list[str | None] = [None] * batch.num_rows
            verdict = [NO_RULE] * batch.num_rows
            for i, key, allow in zip(of, keys, known.verdicts([k.encode() for k in keys]), strict=True):
                if allow is not None and rule[i] is None:
                    rule[i], verdict[i] = key, "allow" if allow else "block"
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return split.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
