"""Extracting the main text of web pages.

A page is cut into blocks of text, each with its place: inside the article,
inside a part that is never the article (menus, headers, footers, sidebars,
notices, adverts, forms, comments), or neither. Pages that mark their article
yield its blocks; an element around the article is never such a part, whatever
its class. Of others the unmarked text is taken. What is not in an article's
paragraphs or headings, on pages of either kind, is searched for what the site
repeats: the words outside these form one stream for each page, and a run of
``RUN`` words is repeated if it stands on ``PAGES`` or more different pages of
the host that are at least ``SHARE`` of them. Near copies of a page count as one
page. A block goes if such runs cover it whole; all others stay as they are, so
no sentence loses a common phrase.

The runs are those a suffix array of the host's streams would show. Suffixes are
cut to ``RUN`` words and grouped instead of sorted whole, because any longer
repeated run is covered by repeated runs of that length; so no task has to hold
a whole host. An article's paragraphs are never searched, since articles quote
each other.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by line breaks in page order. A page without text, or with
NULL, has an empty text. Repeated rows yield the same text.
"""

from __future__ import annotations

import html as html_references
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import add_columns
from orderlens.llm.sketches import count_copies_once, sketches
from orderlens.session import materialize

RUN = 5
PAGES = 3
SHARE = 0.1
#: Bands of the sketches that tell near copies of a page, few as pages of a site have much in common.
COPY_BANDS = 6

ARTICLE, OTHER_PART, UNMARKED, LOOSE = 0, 1, 2, 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+>",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements whose content is not text of the page.
_SILENT = {"head", "script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object"}
#: Elements that do not end a block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article's own sentences. Its other text (``LOOSE``) may belong to the site.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
_PARTS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select"}
#: Class names, ids and roles of parts that are not the article; also as the first word of a hyphenated name.
_PART_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related search share sidebar social sponsored subscribe".split()
)
#: Those that an article's own elements may begin with as well, as in "share-price" or "notice-period".
_TOPICS = set("ad ads banner comment comments consent cookie cookies menu notice popup promo related search share social".split())


def _names(rest: str) -> set[str]:
    return {word for found in _NAMES.findall(rest) for word in "".join(found).lower().split()} if "=" in rest else set()


def _names_part(named: set[str], in_article: bool = False) -> bool:
    """Whether a name tells that an element is another part, by itself or by its first word."""
    first = {re.split("[-_]", word)[0] for word in named}
    return bool(named & _PART_NAMES or first & (_PART_NAMES - _TOPICS if in_article else _PART_NAMES))


def _place(name: str, rest: str, inside: int, wraps: bool) -> int:
    """The place of text in an element, given that of the element around it and whether it wraps the main text."""
    if inside == OTHER_PART or (name in _PARTS and not (wraps and name == "form")) or (name == "header" and inside != ARTICLE):
        return OTHER_PART
    if name in ("html", "body"):
        return inside
    named = _names(rest)
    if not wraps and _names_part(named, inside == ARTICLE):
        return OTHER_PART
    return ARTICLE if name in ("article", "main") or "main" in named else inside


def _tags(page: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; silent elements end after their content."""
    found, at = [], 0
    # Without this end, each "<" after the last tag would be tried up to the end of the page.
    last = page.rfind(">") + 1
    while markup := _MARKUP.search(page, at, last):
        at = markup.end()
        if page.startswith("<!--", markup.start()) and not page.endswith("-->", 0, at):
            at = len(page)
        name = (markup["name"] or "").lower()
        if name in _SILENT and not markup["close"]:
            # The body starts where the head ends, also if nothing closes the head.
            ending = re.compile(rf"</{re.escape(name)}\b[^>]*>" + (r"|(?=<body\b)" if name == "head" else ""), re.IGNORECASE).search(page, at)
            at = ending.end() if ending else len(page)
        found.append((markup.start(), at, name, bool(markup["close"]), markup["rest"] or ""))
    comment = page.find("<!--", max(at, last))
    return found if comment < 0 else [*found, (comment, len(page), "", False, "")]


def _wrappers(tags: list[tuple[int, int, str, bool, str]]) -> set[int]:
    """Where the elements start that hold the main element or the longest article, or else the first heading.

    Their names tell how the page is laid out ("sidebar-first"), not what they hold.
    """
    stack: list[tuple[str, int]] = []
    around: dict[str, set[int]] = {}
    articles: dict[int, set[int]] = {}
    sizes: dict[int, int] = {}
    for start, end, name, closes, rest in tags:
        if closes:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                sizes |= {at: end - at for _, at in stack[depth:] if at in articles}
                del stack[depth:]
        elif name and name not in _VOID | _SILENT | _INLINE:
            outer = {at for _, at in stack}
            if name == "main" or ("main" in rest.lower() and name not in ("html", "body") and "main" in _names(rest)):
                around.setdefault("main", outer | {start})
            elif name == "article" and not _names_part(_names(rest)):
                articles[start] = outer | {start}
            elif name == "h1":
                around.setdefault("h1", outer)
            stack.append((name, start))
    if articles:
        around["article"] = articles[max(articles, key=lambda at: sizes.get(at, tags[-1][1] - at))]
    return around.get("main", set()) | around.get("article", set()) or around.get("h1", set())


def blocks(page: str) -> list[tuple[str, int]]:
    """The page's blocks of text with their places."""
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    place, at, prose = UNMARKED, 0, False
    tags = _tags(page)
    wrappers = _wrappers(tags)

    def end_block() -> None:
        text = " ".join(html_references.unescape("".join(parts)).split())
        if text:
            found.append((text, LOOSE if place == ARTICLE and not prose else place))
        parts.clear()

    for start, end, name, closes, rest in tags:
        parts.append(page[at:start])
        at = end
        if not name:
            continue
        if name not in _INLINE:
            end_block()
            prose = name in _PROSE and not closes
        elif name == "br":
            parts.append(" ")
        if closes:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                if place != stack[depth][1]:
                    end_block()
                place = stack[depth][1]
                del stack[depth:]
        elif name not in _VOID | _SILENT and not (name in _INLINE and "=" not in rest):
            inner = _place(name, rest, place, start in wrappers)
            if inner != place:
                end_block()
            stack.append((name, place))
            place = inner
    parts.append(page[at:])
    end_block()
    return found


def _stream_places(page: list[tuple[str, int]]) -> list[dict]:
    """The blocks, with the place and number of their words in the page's stream."""
    found, at = [], 0
    for text, place in page:
        n = text.count(" ") + 1
        found.append({"text": text, "place": place, "at": at, "n": n})
        at += n * (place != ARTICLE)
    return found


def _page_sketches(pages: list[list[tuple[str, int]]]) -> pa.Array:
    words = [[w for text, place in page if place != OTHER_PART for w in text.split(" ")] for page in pages]
    owner = np.repeat(np.arange(len(pages)), [len(x) for x in words])
    return sketches(pa.array([w for x in words for w in x], pa.string()).dictionary_encode(), owner, len(pages), COPY_BANDS)


def _repeated_runs(streams: DataFrame, pages: DataFrame) -> DataFrame:
    """The runs that each host repeats on a substantial share of its different pages."""
    different = count_copies_once(pages, "_sketch", COPY_BANDS, "_host", ["_page"])
    runs = streams.join(different.select("_page"), "_page", "left_semi").select("_host", F.explode(F.array_distinct("runs")).alias("run"))
    sizes = different.groupBy("_host").agg(F.count("*").alias("pages"))
    counted = runs.groupBy("_host", "run").count().where(f"count >= {PAGES}")
    return counted.join(sizes, "_host").where(f"count >= {SHARE}D * pages").select("_host", "run")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page."""
    spark = pages.sparkSession
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [blocks(x) for x in texts.to_pylist()]
        kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.int32()), ("at", pa.int32()), ("n", pa.int32())]))
        return [pa.array([_stream_places(page) for page in found], kind), _page_sketches(found)]

    block = T.StructType().add("text", T.StringType()).add("place", T.IntegerType()).add("at", T.IntegerType()).add("n", T.IntegerType())
    fields = [T.StructField("_blocks", T.ArrayType(block)), T.StructField("_sketch", T.ArrayType(T.LongType()))]
    host = F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))
    parsed = add_columns(pages.withColumn("_host", host), lambda: compute, fields, html, [*kept, "_host"])
    parsed = materialize(spark, parsed.withColumn("_page", F.monotonically_increasing_id()), "pages")
    marked = F.exists("_blocks", lambda b: b["place"].isin(ARTICLE, LOOSE))
    main = F.filter("_blocks", lambda b: F.when(marked, b["place"].isin(ARTICLE, LOOSE)).otherwise(b["place"] == UNMARKED))
    search = F.exists(main, lambda b: b["place"] != ARTICLE)

    outside = F.filter("_blocks", lambda b: b["place"] != ARTICLE)
    words = F.split(F.array_join(F.transform(outside, lambda b: b["text"]), " "), " ")
    streams = parsed.select("_page", "_host", search.alias("search"), words.alias("words")).where(F.size("words") >= RUN).select(
        "_page", "_host", "search",
        F.expr(f"transform(sequence(1, greatest(1, size(words) - {RUN - 1})), i -> xxhash64(slice(words, i, {RUN})))").alias("runs"),
    )
    covered = (
        streams.where("search")
        .select("_page", "_host", F.posexplode("runs").alias("at", "run"))
        .join(_repeated_runs(streams, parsed), ["_host", "run"])
        .groupBy("_page")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.expr(f"sequence(at, at + {RUN - 1})")))).alias("_covered"))
    )

    join = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n").alias("text")
    own = F.filter("_main", lambda b: (b["place"] == ARTICLE) | F.col("_covered").isNull() | (
        F.size(F.array_except(F.sequence(b["at"], b["at"] + b["n"] - 1), F.col("_covered"))) > 0))
    searched = parsed.where(search).select(*kept, "_page", main.alias("_main")).join(covered, "_page", "left")
    return parsed.where(~search).select(*kept, join(main)).union(searched.select(*kept, join(own)))
