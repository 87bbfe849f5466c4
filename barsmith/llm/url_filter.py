"""Judge URLs against glob rules with a bit-parallel automaton.

All rules are packed into the bits of a few 64-bit words. One step of the automaton (a
shift, an AND with the mask of the character read, an OR with the wildcards that stay
active) advances every rule on every URL of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import ascii_lower, free_name, pages


@dataclass(frozen=True)
class Rule:
    """``host`` fits itself and its subdomains, with paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


LIST_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

BLOCKED_GLOBS = ("*casino*/**", "*pills*/**", "*spam*/**", "*-bets.*/**", "*.ads-*/**", "*.adserver.*/**",
                 "*tracker.*/**", "*porn*/**")
"""Host patterns of gambling, pharmacy, advertising and adult sites, for URLs without a listed rule."""


class GlobAutomaton:
    """Shift-And simulation of many globs. ``*`` fits any run without a slash, ``**`` any run."""

    def __init__(self, globs: Sequence[str]):
        literals, stay, ends, starts = [], [], [], []
        for glob in globs:
            starts.append(len(literals))
            literals.append(None)
            stay.append("")
            k, raw = 0, glob.encode()
            while k < len(raw):
                if raw[k:k + 1] == b"*":
                    wide = raw[k:k + 2] == b"**"
                    stay[-1] = "any" if wide else stay[-1] or "segment"
                    k += 1 + wide
                else:
                    literals.append(raw[k])
                    stay.append("")
                    k += 1
            ends.append(len(literals) - 1)
        self.words = -(-len(literals) // 64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.loop = np.zeros((256, self.words), np.uint64)
        for bit, (char, kind) in enumerate(zip(literals, stay)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if char is not None:
                self.step[char, word] |= mask
            if kind:
                self.loop[:, word] |= mask
            if kind == "segment":
                self.loop[ord("/"), word] &= ~mask
        self.start = np.zeros(self.words, np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.ends = ends

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean matrix: does text i (row) fit glob j (column) as a whole?"""
        raw = [t.encode() for t in texts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ascending = np.sort(sizes)
        state = np.tile(self.start, (len(raw), 1))
        one, top = np.uint64(1), np.uint64(63)
        for t in range(int(sizes.max(initial=0))):
            live = len(raw) - int(np.searchsorted(ascending, t, side="right"))  # longest texts come first
            char, now = data[begins[:live] + t], state[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:live] = (moved & self.step[char]) | (now & self.loop[char])
        ended = [(state[:, bit // 64] >> np.uint64(bit % 64)) & one for bit in self.ends]
        result = np.empty((len(raw), len(self.ends)), bool)
        result[order] = np.stack(ended, axis=1).astype(bool)
        return result


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = LIST_RULES,
               blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) added.

    The longest listed rule that fits decides; without one, ``rule`` is null and the URL is
    blocked if its host fits one of ``blocked``. Null or malformed URLs fit no rule and are
    allowed. Columns of ``urls`` with one of the four new names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.glob for r in ranked] + list(blocked))

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = automaton.match(batch.tolist())
            listed, general = fits[:, :len(ranked)], fits[:, len(ranked):].any(axis=1)
            first = np.where(listed.any(axis=1), listed.argmax(axis=1) if ranked else 0, -1)
            yield pd.DataFrame({
                "rule": [ranked[k].name if k >= 0 else None for k in first],
                "verdict": [ranked[k].verdict if k >= 0 else "block" if bad else "allow"
                            for k, bad in zip(first, general)]})

    host, path = url_parts(F.col("url"))
    new = free_name(urls, "judged")
    return (urls.withColumns({"host": host, "path": path}).withColumn(new, judged(F.concat(F.lit("."), "host", "path")))
            .withColumns({name: F.col(f"{new}.{name}") for name in ("rule", "verdict")}).drop(new))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for every page's URL."""
    return judge_urls(pages(spark, data_dir, "page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
