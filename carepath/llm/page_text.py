"""Main text of web pages, found by deducing the template that pages of a host share.

Markup tokens that occur equally often on every page of a host form an
equivalence class.  Large classes on most of its pages are the host's template;
their tokens nest, and what varies between them fills slots.  Text that repeats
on most pages belongs to the template.  The slot with most of the text that
varies is the main text; navigation, adverts and the like inside it are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage, read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that flow within a block; all others start and end one.
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements, class names and roles that mark what is not main text.
ASIDE = frozenset(
    "head nav header footer aside form button menu navbar navigation sidebar ad ads advert adverts advertisement banner sponsored "
    "promo cookie cookies consent notice notices comment comments breadcrumb breadcrumbs related share social subscribe newsletter popup modal "
    "site-header site-footer page-header page-footer cookie-notice cookie-banner share-buttons social-share related-posts related-articles comment-list comments-area".split()
)
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3"))
#: Elements that are text themselves, whatever their class names say.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
LEAST_CLASS = 3
#: A host with fewer pages shows no template; element names decide there.
LEAST_PAGES = 5


def labels(attributes: str) -> list[str]:
    """Class names and roles of a tag without their digits, and the words of its id after a ``#``.

    Ids tell elements apart but say nothing about what they hold: those of headings are made from their text.
    """
    found = set()
    for m in NAMES.finditer(attributes):
        value = (m[2] or m[3] or m[4] or "").lower()
        if m[1].lower() == "id":
            found.update(f"#{word}" for word in re.findall(r"[a-z]+", value))
        else:
            found.update(re.sub(r"[^a-z_-]+", "", name) for name in value.split())
    return sorted(found - {""})


def is_aside(element: str, names_only: bool = False) -> bool:
    """Whether an open element, by its name or one of its labels, is not main text."""
    name, *named = element.split(".")
    return name in ASIDE or not (names_only or name in PROSE or ASIDE.isdisjoint(named))


def walk(page: str) -> Iterator[tuple[tuple[str, ...], str, str]]:
    """(open elements, element that starts or "", text before the next tag) through a page, in order.

    Missing end tags are implied where the next tag requires it.
    """
    path: list[str] = []
    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            yield tuple(path), "", page[at : tag.start()]
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            for k in range(len(path) - 1, -1, -1):
                if path[k].split(".")[0] == name:
                    del path[k:]
                    break
            yield tuple(path), f"/{name}", ""
            continue
        if name in ENDS_PARAGRAPH or name in ("li", "dd", "dt", "tr", "td", "th", "option"):
            ended = ("p",) if name in ENDS_PARAGRAPH else ("p", name)
            for k in range(len(path) - 1, -1, -1):
                element = path[k].split(".")[0]
                if element in ended:
                    del path[k:]
                    break
                if element not in INLINE:
                    break
        if name not in VOID:
            path.append(name if name in ("html", "body") else ".".join([name, *labels(tag[4])]))  # their class names differ between pages
        yield tuple(path), name, ""
    if at < len(page):
        yield tuple(path), "", page[at:]


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], list[tuple[tuple[str, ...], str]]]]:
    """(open block elements, pieces of text with all their open elements) for each block of a page that has text."""
    pieces: list[tuple[tuple[str, ...], str]] = []
    for path, tag, text in [*walk(page), ((), "p", "")]:
        if text or tag == "br":
            pieces.append((path, text or " "))
        elif tag.lstrip("/") not in INLINE:
            if any(text.strip() for _, text in pieces):
                inside = pieces[0][0]
                while inside and inside[-1].split(".")[0] in INLINE:
                    inside = inside[:-1]
                yield inside, pieces
            pieces = []


def joined(texts: Iterable[str]) -> str:
    return " ".join(html.unescape("".join(texts)).split())


def block_code(token: str, text: str) -> int:
    """A number from 1 for a text and the element around it."""
    return 1 + int.from_bytes(blake2b(f"{token}\n{text}".encode("utf-8", "replace"), digest_size=6).digest(), "big")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element, told apart by the elements around it, starts on each page, and each block of text.

    Elements have block 0 and the characters of all text inside them.
    """
    for batch in batches:
        rows = []
        for host, page_id, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
            seen, chars, texts = {"": 1}, Counter(), {}
            for path, starts, _ in walk(page or ""):
                if starts and starts[0] != "/" and starts not in INLINE and starts not in VOID:
                    seen[">".join(path)] = seen.get(">".join(path), 0) + 1
            for path, pieces in blocks(page or ""):
                if "head" not in path[:2] and (text := joined(x for _, x in pieces)):
                    token = ">".join(path)
                    code = block_code(token, text)
                    texts[code] = (token, texts.get(code, ("", 0))[1] + len(text))
                    for k in range(len(path) + 1):
                        chars[">".join(path[:k])] += len(text)
            rows += [(host, page_id, token, 0, n, chars[token]) for token, n in seen.items()]
            rows += [(host, page_id, token, code, 1, n) for code, (token, n) in texts.items()]
        columns = list(zip(*rows)) or [[]] * 6
        types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "page_id", "token", "block", "times", "chars"])


def main_slot(elements: list[tuple[str, int]], repeated: list[tuple[str, int]]) -> tuple[str, str] | None:
    """(slot, region) of a template, or None if no text varies.

    ``elements`` are those that stand once on a page, with the characters inside
    them on all pages; ``repeated`` are the elements and characters of text that
    repeats.  The slot is the innermost element with most of the text that
    varies, the region also has the nearest heading that varies.
    """
    varying = {token: chars - sum(n for inside, n in repeated if f"{inside}>".startswith(f"{token}>" if token else "")) for token, chars in elements}
    if varying.get("", 0) <= 0:
        return None
    slot = max((token for token, n in varying.items() if 2 * n > varying[""]), key=lambda token: (len(token.split(">")) if token else 0, token))
    path = slot.split(">")
    if path[-1].split(".")[0] in PROSE:  # one long paragraph on each page: the text is what holds it
        path.pop()
    shared = [
        next((k for k, (a, b) in enumerate(zip(path, token.split(">"))) if a != b), min(len(path), token.count(">")))
        for token, n in varying.items() if n > 0 and token.split(">")[-1].split(".")[0] in HEADINGS
    ]
    return ">".join(path), ">".join(path[: max(shared, default=len(path))])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, elements, texts in zip(*(batch.column(c).to_pylist() for c in ("host", "elements", "texts"))):
            found = main_slot([(x["token"], x["chars"]) for x in elements], [(x["token"], x["chars"]) for x in texts])
            rows.append((host, *(found or (None, None)), [x["block"] for x in texts] if found else []))
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.string(), pa.string(), pa.string(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "slot", "region", "repeated"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, region, repeated) of each host with ``LEAST_PAGES`` pages or more.

    The occurrence vector of a token is its number on every page.  Vectors are
    compared by page count, total and a combined hash, so no host is gathered.
    ``repeated`` has the codes of the texts that stand on most pages; see
    :func:`main_slot` for the others.
    """
    tokens = pages.mapInArrow(_tokens, "host string, page_id long, token string, block long, times long, chars long")
    vector = F.bit_xor(F.when(F.col("block") == 0, F.xxhash64("page_id", "times"))).alias("vector")
    counted = tokens.groupBy("host", "token", "block").agg(F.count("*").alias("pages"), F.sum("times").alias("total"), F.sum("chars").alias("chars"), vector)
    vectors = cut_lineage(counted.where("block = 0 or pages > 1"))
    sizes = vectors.where("token = '' and block = 0").select("host", F.col("pages").alias("host_pages")).where(F.col("host_pages") >= LEAST_PAGES)
    frequent = vectors.join(sizes, "host").where("2 * pages > host_pages")
    once = frequent.where("block = 0 and total = pages")
    classes = once.groupBy("host", "pages", "vector").agg(F.collect_list(F.struct("token", "chars")).alias("tokens")).where(F.size("tokens") >= LEAST_CLASS)
    elements = classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("elements"))
    texts = frequent.where("block != 0").groupBy("host").agg(F.collect_list(F.struct("token", "block", "chars")).alias("texts"))
    found = elements.join(texts, "host", "left").withColumn("texts", F.coalesce("texts", F.array()))
    return found.mapInArrow(_slots, "host string, slot string, region string, repeated array<long>")


def main_text(page: str, slot: str | None = None, region: str | None = None, repeated: frozenset[int] = frozenset()) -> str:
    """Blocks of the region that the host's template leaves open, one per line.

    Texts in ``repeated`` belong to the template where they stand outside the
    slot and the article around it; there they stay only on a page that has
    nothing else.  Inside, a text stays however many pages have it.  Without a region, or on a
    page without text in it, the article elements count; without one, all text.
    Elements that ``ASIDE`` names are left out unless the slot or article lies in them.
    """
    found = list(blocks(page))
    inside = tuple(slot.split(">")) if slot and slot.split(">")[-1] not in ("html", "body") else None
    article = next((k for k, x in enumerate(inside or (), 1) if x.split(".")[0] == "article"), None)
    within = inside[:article] if inside else None

    def own(path: tuple[str, ...], pieces: list) -> bool:
        return within is not None and path[: len(within)] == within or block_code(">".join(path), joined(x for _, x in pieces)) not in repeated

    texts = [block for block in found if own(*block)] if repeated else found

    def chosen(texts: list, begins: Callable[[tuple[str, ...]], int | None], names_only: bool = False) -> str:
        """Text of the pieces for which ``begins`` gives the number of elements that enclose the main text."""
        lines = []
        for _, pieces in texts:
            kept = []
            for path, text in pieces:
                start = begins(path)
                if start is not None and not any(is_aside(x, names_only) for x in path[start:]):
                    kept.append(text)
            lines.append(joined(kept))
        return "\n".join(x for x in lines if x)

    if region is not None:
        inner, outer = (tuple(x.split(">")) if x else () for x in (slot, region))

        def in_region(path: tuple[str, ...]) -> int | None:
            if path[: len(outer)] != outer:
                return None
            return next((k for k, (a, b) in enumerate(zip(path, inner)) if a != b), min(len(path), len(inner)))

        if text := chosen(texts, in_region) or chosen(found, in_region):
            return text

    def in_article(path: tuple[str, ...]) -> int | None:
        return next((k for k, x in enumerate(path, 1) if x.split(".")[0] in MAIN), None)

    if any(in_article(path) for path, _ in found):
        return chosen(found, in_article)
    return chosen(texts, lambda path: 0) or chosen(texts, lambda path: 0, names_only=True)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("html", "slot", "region", "repeated"))
        texts = [main_text(page or "", slot, region, frozenset(repeated or ())) for page, slot, region, repeated in zip(*columns)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  Returns page_id, url, text
    (empty if there is none, as for a null html) and n_chars.  Pages without a
    url share one template; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    # A table of its own, so that Spark can split a host with very many pages in the join.
    templates = cut_lineage(host_templates(read.select("host", "page_id", "html")))
    return read.join(templates, "host", "left").select("page_id", "url", "html", "slot", "region", "repeated").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole page table."""
    return extract_text(read_table(spark, data_dir, "pages"))
