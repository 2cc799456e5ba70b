"""URL filtering with a bit-parallel wildcard automaton.

All rules are globs over the canonical URL (host and path). Each glob takes a
run of bits, one per character and one for its start; a set bit says that so
much of the glob fits the URL read so far. One shift, two masks and an OR per
character so move all globs on together, for all URLs of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

Rule = tuple[str, str]  # verdict (allow or block), pattern

# Sites and files that hold no prose: spam and gambling hosts, downloads, media,
# and pages that only serve visitors who act.
PLAIN_RULES: tuple[Rule, ...] = (
    ("block", "*spam*/**"), ("block", "*casino*/**"), ("block", "*porn*/**"),
    ("block", "**.zip"), ("block", "**.exe"), ("block", "**.jpg"), ("block", "**.png"), ("block", "**.mp4"),
    ("block", "**/login**"), ("block", "**/cart/**"), ("block", "**/wp-admin/**"),
)


class WildcardAutomaton:
    """Matches many globs against many texts. `*` stands for any characters but
    a slash, `**` for any characters, `?` for one character but a slash."""

    def __init__(self, globs: Sequence[str]):
        parsed = [self.parse(g) for g in globs]
        self.letters = np.array(sorted({ord(c) for g, _ in parsed for c in g if len(c) == 1} | {ord("/")}), np.uint32)
        size = sum(len(symbols) + 1 for symbols, _ in parsed)
        # One row of bits per letter; the last row is for letters in no glob.
        moves, stays = np.zeros((2, len(self.letters) + 1, size), bool)
        slash, at = np.searchsorted(self.letters, ord("/")), 0
        starts, ends = [], []
        for symbols, loops in parsed:
            starts.append(at)
            for k, symbol in enumerate(symbols, 1):
                if symbol == "any":
                    moves[:, at + k] = True
                    moves[slash, at + k] = False
                else:
                    moves[np.searchsorted(self.letters, ord(symbol)), at + k] = True
            for k, over_slash in loops.items():
                stays[:, at + k] = True
                stays[slash, at + k] = over_slash
            at += len(symbols) + 1
            ends.append(at - 1)
        self.moves, self.stays = self.pack(moves), self.pack(stays)
        self.start = self.pack(np.isin(np.arange(size), starts)[None])[:, 0]
        self.ends = np.array(ends, np.int64)

    @staticmethod
    def parse(glob: str) -> tuple[list[str], dict[int, bool]]:
        """The characters of a glob (`any` for ?), and after how many of them
        others may follow: True if slashes may, too."""
        symbols: list[str] = []
        loops: dict[int, bool] = {}
        for k, c in enumerate(glob):
            if c == "*":
                loops[len(symbols)] = loops.get(len(symbols), False) or glob[k:k + 2] == "**"
            else:
                symbols.append("any" if c == "?" else c)
        return symbols, loops

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        """Rows of bits as columns of 64-bit words."""
        padded = np.zeros((len(bits), -(-max(bits.shape[1], 1) // 64) * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8").T.copy()

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Whether each text (row) fits each glob (column) as a whole."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.minimum(np.searchsorted(self.letters, chars), len(self.letters) - 1)
        letters[self.letters[letters] != chars] = len(self.letters)
        begins = (np.cumsum(lengths) - lengths)[order]
        state = np.repeat(self.start[:, None], len(texts), 1)
        # Longest first: the texts that still have a character are a prefix.
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
        for k, n in enumerate(going.tolist()):
            letter, now = letters[begins[:n] + k], state[:, :n]
            moved = now << np.uint64(1)
            moved[1:] |= now[:-1] >> np.uint64(63)
            state[:, :n] = moved & self.moves[:, letter] | now & self.stays[:, letter]
        found = np.empty((len(texts), len(self.ends)), bool)
        found[order] = (state[self.ends >> 6] >> (self.ends & 63).astype(np.uint64)[:, None] & np.uint64(1)).T.astype(bool)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first `://` up to a slash, question mark or hash, with
    A-Z in lower case, and what follows up to a question mark or hash. Both are
    empty for a null or another text."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule], plain_rules: Sequence[Rule] = PLAIN_RULES,
               otherwise: str = "allow", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The `keep` columns, host, path, rule, verdict and pattern of every page's `url`.

    A site rule such as `example.net/en/` fits its host and all subdomains where
    the path starts with its own; the longest one that fits gives `rule` and the
    verdict. Where none fits, rule is null and the longest plain rule that fits
    decides (`pattern`), else `otherwise`. Of rules of equal length the first
    counts. A null or unusable URL fits no site rule. Repeated rows are judged
    alike. Nothing is shuffled; URLs of any length are read whole.
    """
    rules = [*site_rules, *plain_rules]
    # A site rule takes two globs: the host itself, and its subdomains.
    globs = [g for _, site in site_rules for g in (f"{site}**", f"*.{site}**")] + [p for _, p in plain_rules]
    owner = np.array([k // 2 for k in range(2 * len(site_rules))] + list(range(len(site_rules), len(rules))), np.int64)
    # Rules by precedence: site rules first, longer ones first.
    ranked = sorted(range(len(rules)), key=lambda r: (r >= len(site_rules), -len(rules[r][1]), r))
    rank = np.argsort(ranked)[owner] if rules else owner

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(globs)
        for batch in batches:
            found = automaton.matches([h + p for h, p in zip(batch["url_host"].to_pylist(), batch["url_path"].to_pylist())])
            best = np.where(found, rank, len(rules)).min(1, initial=len(rules))
            number = np.append(ranked, -1).astype(np.int32)[best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "url_rule"])

    host, path = host_and_path(F.col("url"))
    kept = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    rows = pages.select(*kept, host.alias("url_host"), path.alias("url_path"))
    judged = rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("url_rule", IntegerType())]))
    number = F.col("url_rule")

    def of_rule(part: int) -> Column:
        return F.get(F.array(*[F.lit(r[part]) for r in rules]).cast("array<string>"), F.when(number >= 0, number))

    return judged.select(
        *[F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)],
        F.col("url_host").alias("host"), F.col("url_path").alias("path"),
        F.when(number < len(site_rules), of_rule(1)).alias("rule"),
        F.coalesce(of_rule(0), F.lit(otherwise)).alias("verdict"),
        F.when(number >= len(site_rules), of_rule(1)).alias("pattern"))
