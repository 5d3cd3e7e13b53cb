"""Main text of web pages, with page templates deduced from pages of the same host.

Every block tag (with its place among the open elements) and every block of text is a token. Tokens
that occur equally often on every page of a host, that is, share one occurrence vector,
form an equivalence class. A class is valid if it holds markup, spans enough pages and its
tokens always stand in one enclosing element. The valid classes of a host, nested by these elements, are
its template: fixed texts, such as a notice under every article, and elements whose changing
texts are the template's slots. The element that stands once on a page and whose slots hold most of the
host's text is where its articles stand; the slots in it are the main text. HTML's own article and
main elements are never cut further. Tags and names tell menus, adverts and the like within a
page; they decide alone on hosts with too few pages for a template.

Pages of a host with the same article count as one page, so copies of an article, however
many, do not make it a template.

Occurrence vectors are compared by a hash that is summed up by exclusive or, so a host of
any size is aggregated in parts, and no task sees more than one page at a time.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callpulse.llm.components import checkpointed
from callpulse.llm.textbatch import small_batches

MIN_PAGES = 8  # distinct pages from which a host's template is deduced
MOST = 2, 3  # share of a host's text that the element around its articles holds at least
BROADCAST_TOKENS = 1_000_000
GROUP_PAGES = 2000

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMED = re.compile(r"(?<![\w:.-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_LEFT_OUT = frozenset("head nav menu header footer aside form button select option dialog".split())
# Class names, ids and roles of what is no main text. A name of several words counts if the others say nothing
# against it: "user-comments" does, "no-sidebar" and "has-comments" do not.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu "
    "nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split())
_NEUTRAL_WORDS = frozenset("area bar block box buttons container inner links list main outer page posts section site slot top user widget wp wrapper".split())
_NEVER_LEFT_OUT = frozenset("html body main article".split())
_ARTICLE_NAMES = frozenset("main main-content".split())

# Start tags that end open elements whose end tag HTML lets authors omit: (what they end, what they don't reach out of).
_ENDS_P = frozenset("p"), frozenset("table td th caption button object".split())
_ENDS = {name: [_ENDS_P] for name in (
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li main menu nav ol p pre search section summary table ul").split()}
for _names, _ended, _within in (("li", "li", "ul ol menu table"), ("dt dd", "dt dd", "dl table"), ("td th", "td th", "table"), ("tr", "tr td th", "table"),
                                ("thead tbody tfoot", "caption colgroup thead tbody tfoot tr td th", "table")):
    for _name in _names.split():
        _ENDS[_name] = [(frozenset(_ended.split()), frozenset(_within.split())), *_ENDS.get(_name, [])]
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_COUNTED = np.dtype([("token", "<i8"), ("parent", "<i8"), ("n", "<i4"), ("words", "<i4"), ("is_text", "?")])
_INSIDE = "\x1f"  # between the elements of a path


def _says_left_out(name: str) -> bool:
    words = set(re.split("[-_]+", name)) - {""}
    return not words.isdisjoint(_LEFT_OUT_NAMES) and words <= _LEFT_OUT_NAMES | _NEUTRAL_WORDS


def _end_open(stack: list[tuple[str, str, bool, bool]], name: str) -> None:
    """Drop the open elements that a start tag ends."""
    for ended, within in _ENDS[name]:
        keep = len(stack)
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in within:
                break
            if stack[k][0] in ended:
                keep = k
        del stack[keep:]


def tokens(page: str) -> Iterator[tuple[str, str, str, bool, bool]]:
    """(kind, value, enclosing elements, in the article, left out) of each tag and text; kinds: open, close, break and text."""
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    for m in _TOKEN.finditer(page):
        name = (m[3] or "").lower()
        # The end of the head may be left out: whatever cannot stand in it ends it.
        if stack[-1][0] == "head" and not m[2] and not m[1] and (name not in _IN_HEAD if name else m[0][0] != "<" and not m[0].isspace()):
            stack.pop()
        if name in _ENDS and not m[2]:
            _end_open(stack, name)
        _, path, article, out = stack[-1]
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                yield "text", m[0], path, article, out
            continue
        if name in _VOID:
            yield "break" if name not in _INLINE else "void", name, path, article, out
        elif m[2]:
            if any(name == s[0] for s in stack):
                while stack[-1][0] != name:
                    stack.pop()
                _, path, article, out = stack.pop()
            yield ("inline" if name in _INLINE else "close"), name, path, article, out
        else:
            named = " ".join("".join(x) for x in _NAMED.findall(m[4]))
            names = set(named.lower().split())
            out = out or name in _LEFT_OUT or (name not in _NEVER_LEFT_OUT and any(map(_says_left_out, names)))
            article = article or name in ("article", "main") or not names.isdisjoint(_ARTICLE_NAMES)
            # Inline tags and paragraphs are often left open, so they don't deepen the path.
            path = path if name in _INLINE or name in ("p", "li") else f"{path}{_INSIDE}{name} {' '.join(named.split())}"
            stack.append((name, path, article, out))
            yield ("inline" if name in _INLINE else "open"), name, path, article, out


def blocks(page: str) -> Iterator[tuple[str, str, str, bool, bool]]:
    """The tokens of a page with the text between two block tags as one token, inline tags left out."""
    held: list[tuple[str, str, str, bool, bool]] = []
    for token in tokens(page):
        if token[0] == "text":
            held.append(token)
        elif token[0] in ("open", "close", "break"):
            yield from _joined(held)
            held = []
            yield token
    yield from _joined(held)


def _joined(texts: list[tuple[str, str, str, bool, bool]]) -> Iterator[tuple[str, str, str, bool, bool]]:
    """One token for each stretch of texts alike in what encloses them."""
    for place, group in itertools.groupby(texts, key=lambda t: t[2:]):
        value = " ".join("".join(html.unescape(t[1]) for t in group).split())
        if value:
            yield ("text", value, *place)


def _text_hash(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


def host_of(url="url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def _slot_words(parts: list[tuple[str, str, str, bool, bool]]) -> dict[str, int]:
    """Words of text that is not left out within each element, by its path; elements within an article have none of their own."""
    words: dict[str, int] = {}
    for kind, value, path, article, out in parts:
        if kind == "text" and not out:
            n = value.count(" ") + 1
            for outer in itertools.accumulate(path.split(_INSIDE), lambda a, b: a + _INSIDE + b):
                words[outer] = words.get(outer, 0) + n
                if article and re.match("(?:article|main) ", outer.rpartition(_INSIDE)[2]):
                    break
    return words


def _markup_hash(kind: str, name: str, path: str) -> int:
    return xxhash.xxh64_intdigest(f"{kind} {name} {path}") - (1 << 63)


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, texts, content): the fixed texts of each host's template, and the element that its articles stand in."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, counted = [], []
            for page in batch.column(1).to_pylist():
                parts = list(blocks(page or ""))
                words = _slot_words(parts)
                counts: dict[tuple[int, bool], list[int]] = {}
                for kind, value, path, *_ in parts:
                    token = _text_hash(path, value) if kind == "text" else _markup_hash(kind, value, path)
                    inside = words.get(path, 0) if kind == "open" else 0
                    counts.setdefault((token, kind == "text"), [0, xxhash.xxh64_intdigest(path) - (1 << 63), inside])[0] += 1
                articles.append(xxhash.xxh64_intdigest(_own_text(parts, Template())) - (1 << 63))
                counted.append(np.array([(token, parent, n, inside, is_text) for (token, is_text), (n, parent, inside) in counts.items()], _COUNTED).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(articles, pa.int64()), pa.array(counted, pa.binary())],
                                             ["host", "article", "counted"])

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int, bool], list[int]] = {}
            for host, article, counted in zip(*(column.to_pylist() for column in batch.columns)):
                number = article + (1 << 63)
                for token, parent, n, inside, is_text in np.frombuffer(counted, _COUNTED).tolist():
                    own = sums.setdefault((host, token, is_text), [0, 0, parent, parent, 0, 0])
                    own[0] += 1
                    own[1] ^= xxhash.xxh64_intdigest(n.to_bytes(8, "little"), number)
                    own[2], own[3] = min(own[2], parent), max(own[3], parent)
                    own[4] += inside
                    own[5] = max(own[5], n)
            keys, values = list(zip(*sums)) or [[], [], []], list(zip(*sums.values())) or [[]] * 6
            vector = pa.array([v - (1 << 63) for v in values[1]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int64()), pa.array(keys[2], pa.bool_()), pa.array(values[0], pa.int64()),
                 vector, *(pa.array(v, pa.int64()) for v in values[2:])],
                ["host", "token", "is_text", "pages", "vector", "low", "high", "words", "most"])

    found = (pages.select(host_of().alias("host"), "html")
             .mapInArrow(count_tokens, "host string, article long, counted binary")
             .groupBy("host", "article").agg(F.min("counted").alias("counted"))
             .mapInArrow(occurrences, "host string, token long, is_text boolean, pages long, vector long, low long, high long, words long, most long")
             .groupBy("host", "token", "is_text")
             .agg(F.sum("pages").alias("pages"), F.bit_xor(F.col("vector").bitwiseXOR(F.lit(-1 << 63))).alias("vector"),
                  F.min("low").alias("low"), F.max("high").alias("high"), F.sum("words").alias("words"), F.max("most").alias("most"))
             .where((F.col("pages") >= min_pages) & (F.col("low") == F.col("high"))))
    once = F.when(~F.col("is_text") & (F.col("most") == 1) & (F.col("words") > 0), F.struct("words", "token"))
    classes = found.groupBy("host", "pages", "vector").agg(
        F.bool_or(~F.col("is_text")).alias("has_markup"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
        F.collect_list(once).alias("elements")).where("has_markup")
    nested = classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list("elements")).alias("elements"))
    most = F.expr(f"filter(elements, x -> {MOST[1]} * x.words >= {MOST[0]} * array_max(elements.words))")
    return nested.select("host", "texts", F.array_min(most)["token"].alias("content"))


@dataclass(frozen=True)
class Template:
    """What a host's pages share: fixed texts, and the element around their articles. Without pages enough it is empty."""

    texts: frozenset[int] = frozenset()
    content: int | None = None


def main_text(page: str, template: Template = Template()) -> str:
    """The page's own text in its article (or, without one, in its body), blocks joined by one blank."""
    return _own_text(list(blocks(page)), template)


def _own_text(parts: list[tuple[str, str, str, bool, bool]], template: Template) -> str:
    whole = not any(article for *_, article, _ in parts)
    content = "" if template.content is None else next(
        (path + _INSIDE for kind, name, path, *_ in parts if kind == "open" and _markup_hash(kind, name, path) == template.content), "")
    return " ".join(value for kind, value, path, article, out in parts
                    if kind == "text" and not out and (article or whole) and (path + _INSIDE).startswith(content)
                    and not (template.texts and _text_hash(path, value) in template.texts))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every row; NULL and empty pages give an empty text, repeated rows equal ones.

    Hosts with fewer than ``min_pages`` different pages have no template.
    """
    small_batches(pages.sparkSession)
    templates = checkpointed(host_templates(pages, min_pages))
    rows = pages.select("page_id", "url", "html", host_of().alias("host"))
    kind = StructType([pages.schema["page_id"], StructField("url", StringType()), StructField("text", StringType()), StructField("n_chars", LongType())])

    def extracted(table: pa.RecordBatch | pa.Table, template_of) -> list[pa.Array]:
        found = [main_text(page or "", template_of(host)) for page, host in zip(table.column(2).to_pylist(), table.column(3).to_pylist())]
        return [table.column(0), table.column(1), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())]

    def by_host(table) -> dict[str, Template]:
        return {host: Template(frozenset(texts), content) for host, texts, content in zip(*(c.to_pylist() for c in table.columns))}

    size = templates.agg(F.coalesce(F.sum(F.size("texts") + 8), F.lit(0))).first()[0]
    if size <= BROADCAST_TOKENS:  # about 8 bytes each
        shared = pages.sparkSession.sparkContext.broadcast(by_host(templates.toArrow()))

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(extracted(batch, lambda host: shared.value.get(host, Template())), kind.names)

        return rows.mapInArrow(extract, kind)

    # Pages of a host are dealt into groups of bounded size; each gets the host's template once.
    groups = rows.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).cast("int").alias("groups"))
    spread = templates.join(groups, "host").select("host", "texts", "content", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    dealt = rows.join(groups, "host").select(*rows.columns, F.pmod(F.xxhash64("page_id", "url", "html"), F.col("groups")).cast("int").alias("group"))

    def extract_group(own: pa.Table, template: pa.Table) -> pa.Table:
        templates_ = by_host(template.select(["host", "texts", "content"]))
        return pa.Table.from_arrays(extracted(own, lambda host: templates_.get(host, Template())), kind.names)

    return dealt.groupBy("host", "group").cogroup(spread.groupBy("host", "group")).applyInArrow(extract_group, kind)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
