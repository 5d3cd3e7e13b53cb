"""URL filters: a bit-parallel automaton that matches many glob rules against each URL at once.

A URL is judged in its canonical form, lower-case host followed by path. In a rule, ``*``
stands for any characters but ``/``, ``**`` for any characters, ``?`` for one. Every literal
character of every rule owns one bit of a row of 64-bit words. Reading a character shifts all
bits by one and keeps those whose own character was read (Shift-And); a wildcard keeps its
bit alive. All rules, and all URLs of a batch, advance together.

Rules of a list by host and path prefix come first, the longest that fits decides. URLs
without one are judged by the general rules, which name pages without prose.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.llm.textbatch import Texts, slices

#: Host and path prefix, with the verdict for the host and all its subdomains.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Pages that hold no prose: accounts, shops, searches, adverts and files of other kinds.
GENERAL_RULES = (
    "**/login**", "**/signin**", "**/signup**", "**/register/**", "**/account/**", "**/wp-admin/**", "**/wp-login**",
    "**/cart/**", "**/checkout/**", "**/search/**", "**/tag/**", "**/feed/", "**/rss**", "**/ads/**", "**/cgi-bin/**",
    "ads.*/**", "adserver.*/**", "tracker.*/**", "*.doubleclick.*/**",
    "**.jpg", "**.jpeg", "**.png", "**.gif", "**.svg", "**.css", "**.js", "**.zip", "**.gz", "**.exe", "**.mp?", "**.avi",
)


class GlobSet:
    """Glob rules packed into the bits of multiword masks."""

    def __init__(self, rules: Sequence[str], any_case: bool = False):
        reads, stays, self.first, self.last, bit = [], [], [], [], 0
        for rule in rules:
            self.first.append(bit)
            reads.append(())  # the state before any character; nothing leads into it
            stays.append(())
            bit += 1
            for k, c in enumerate(raw := rule.encode()):
                if c == ord("*"):
                    deep = raw[k - 1:k] == b"*" or raw[k + 1:k + 2] == b"*"
                    stays[-1] = range(256) if deep else [b for b in range(256) if b != ord("/")]
                    continue
                letters = {c, *bytes([c]).upper(), *bytes([c]).lower()} if any_case else {c}
                reads.append(range(256) if c == ord("?") else letters)
                stays.append(())
                bit += 1
            self.last.append(bit - 1)
        self.width = bit // 64 + 1
        self.reads, self.stays = self._masks(reads), self._masks(stays)
        self.start = self._masks([(0,) if k in set(self.first) else () for k in range(bit)])[0]

    def _masks(self, characters: list) -> np.ndarray:
        masks = np.zeros((256, self.width), np.uint64)
        for bit, held in enumerate(characters):
            masks[list(held), bit // 64] |= np.uint64(1 << (bit % 64))
        return masks

    def match(self, urls: Texts) -> np.ndarray:
        """[url, rule]: whether the whole URL fits the rule."""
        lengths = np.diff(urls.bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = urls.bounds[:-1][order], lengths[order]
        state = np.tile(self.start, (urls.n, 1))
        one, top = np.uint64(1), np.uint64(63)
        longer = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
        for step, n in enumerate(longer):
            read = urls.data[begins[:n] + step]
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = (moved & self.reads[read]) | (now & self.stays[read])
        last = np.array(self.last, np.int64)
        result = np.empty((urls.n, len(last)), bool)
        result[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & one
        return result


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               general_rules: Sequence[str] = GENERAL_RULES) -> DataFrame:
    """page_id, host, path, the site rule that decides (or NULL), and the verdict of every row.

    Without ``://`` or URL, host and path are empty; such rows fit no rule and are allowed.
    Repeated rows are judged alike.
    """
    sites = sorted(site_rules, key=lambda r: -len(r[0]))
    site_globs = GlobSet([form for rule, _ in sites for form in (f"{rule}**", f"*.{rule}**")])
    general = GlobSet(general_rules, any_case=True)
    names, verdicts = np.array([*(r for r, _ in sites), None], object), np.array([*(v for _, v in sites), None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(3)):
                fits = site_globs.match(part).reshape(part.n, len(sites), 2).any(axis=2)
                best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(sites))
                verdict = np.where(best < len(sites), verdicts[best], np.where(general.match(part).any(axis=1), "block", "allow"))
                own = batch.slice(part.first_row, part.n).columns[:3]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(verdict, pa.string())],
                                                 ["page_id", "host", "path", "rule", "verdict"])

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    host = F.translate(F.regexp_extract("url", pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(F.regexp_extract("url", pattern, 2), F.lit("")).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.select("*", F.concat("host", "path").alias("canonical")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Which pages may be crawled, by their URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
