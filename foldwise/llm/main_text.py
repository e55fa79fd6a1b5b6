"""Main text of web pages, by the templates that pages of one host share.

A page is read as tokens: an element with its place in the page, or a block's text at its place. Tokens of a
host that occur equally often on each of its pages form an equivalence class. Classes are nested: a text is part of the
host's template if an element around it is in its class; the rest of the page are the template's slots. Slots in
menus, adverts, forms and the like hold no main text. Where a page marks its article or main part, only the slots in it
do, and its template texts are those that come with every such part of the host, like a call to share the article.
Pages with the same texts count once, so copies of a page make no template.
Occurrences are compared by a combinable digest, so the pages of a large host are never brought together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.llm.frames import add_columns
from foldwise.llm.words import slices
from foldwise.session import ensure_checkpoint_dir

#: Pages with different texts on which a class must occur before its texts count as template.
SUPPORT = 8
#: Template texts take at most this part of a marked article. Where they take more, the pages are variants of one article.
MOST = 0.2
#: Templates with at most this many tokens in all are sent to every executor, so that pages stay where they are.
SENT = 250_000
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without main text, and words in a class, id or role that mark such elements.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav "
    "navbar navigation newsletter notice popup promo promotion related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe widget".split())
#: Whole pages and their main parts bear such words too ("has-sidebar", "comments-open"), so there they mark nothing.
WHOLE = frozenset("html body main article".split())
#: Some sites wrap a whole page in one form. A form that holds one of these is such a wrapper.
_WRAPPER = re.compile(r"<form(?=[\s>])(?:(?!</form\s*>).)*?<(?:article|main|h1)(?=[\s>])", re.S | re.I)
#: Why an element's text is left out.
BY_NAMES, BY_KIND = 1, 2
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-z][\w:-]*)([^>]*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


def read_blocks(html: str) -> tuple[list[tuple[str, str]], list[str], bool]:
    """(blocks, elements, marked): (place, text) of the blocks that may be main text, the places of all elements, and
    whether the page marks its article or main part, so that the blocks are those in it."""
    blocks: list[tuple[int, int, str, str]] = []
    elements: list[str] = []
    # An open element: name, place, why its text is left out, 2 in an article or 1 in a main part, and how many
    # elements left out by their names hold that article.
    stack: list[tuple[str, str, int, int, int]] = [("", "", 0, 0, 0)]
    parts: list[str] = []
    best, at = 0, 0
    wrappers = {found.start() for found in _WRAPPER.finditer(html)}

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append((stack[-1][4], stack[-1][3], next(x[1] for x in reversed(stack) if x[0] in BLOCKS or not x[0]), text))

    for token in _TOKEN.finditer(html):
        if token.start() > at and not stack[-1][2]:
            parts.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if token[2] or token[5]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if stack[i][0] in BLOCKS and name not in BLOCKS:
                    break
        elif name not in VOID:
            if name in BLOCKS:
                # A paragraph or item ends where the next block, or item, begins.
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == "p" or stack[i][0] == name == "li":
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCKS:
                        break
            names = " ".join(_NAMES.findall(token[4] or token[7] or "")).lower()
            _, place, out, inside, named = stack[-1]
            words = set(_WORD.findall(names))
            if token.start() in wrappers:
                words = set()
            elif name in ASIDE or (not inside and name == "header"):
                out = BY_KIND
            elif not out and name not in WHOLE and (words & ASIDE_NAMES or (not inside and "header" in words)):
                out = BY_NAMES
            if out != BY_KIND and name in ("article", "main"):
                # A page has one main part, but an article in such an element may also be a comment or a teaser.
                named = named + (out == BY_NAMES) if name == "article" else 0
                out, inside = 0, max(inside, 2 if name == "article" else 1)
                best = best if named else max(best, inside)
            place = f"{place}/{name}.{'.'.join(sorted(words))}"
            stack.append((name, place, out, inside, named))
            elements.append(place)
    if at < len(html) and not stack[-1][2]:
        parts.append(html[at:])
    flush()
    chosen = [(place, text) for named, inside, place, text in blocks if not named and inside >= best]
    if best < 2:
        # No article stands elsewhere: those in elements left out by their names are the page's if they hold most text.
        articles = [(place, text) for named, _, place, text in blocks if named == 1]
        if sum(len(text) for _, text in articles) > sum(len(text) for _, text in chosen):
            return articles, elements, True
    return chosen, elements, best > 0


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - 2**63


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): (token, vector) of the elements and texts in the classes that hold both, for the hosts of pages (host, html).

    Tokens with the same vector are in one class.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            contents, ends, found = [], [0], []
            for html in batch["html"].to_pylist():
                blocks, elements, _ = read_blocks(html or "")
                contents.append(_token(*(text for _, text in blocks)))
                found += [(_token(*block), True, n) for block, n in Counter(blocks).items()]
                found += [(_token(place), False, n) for place, n in Counter(elements).items()]
                ends.append(len(found))
            kinds = {"token": pa.int64(), "is_text": pa.bool_(), "n": pa.int32()}
            columns = zip(*found) if found else ((),) * len(kinds)
            cells = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values())], list(kinds))
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(contents, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)], ["host", "content", "tokens"])

    occurrences = (pages.select("host", "html").mapInArrow(tokens, "host string, content long, tokens array<struct<token: long, is_text: boolean, n: int>>")
                   .groupBy("host", "content").agg(F.min("tokens").alias("tokens"))
                   .select("host", "content", F.inline("tokens"))
                   .groupBy("host", "token", "is_text").agg(F.bit_xor(F.xxhash64("content", "n")).alias("vector"), F.count("*").alias("pages"))
                   .where(F.col("pages") >= SUPPORT))
    # A class may hold very many texts, but each is on SUPPORT pages or more.
    return (occurrences.groupBy("host", "vector", "pages")
            .agg(F.bool_or("is_text").alias("text"), F.bool_and("is_text").alias("only_text"), F.collect_list(F.struct("token", "vector")).alias("tokens"))
            .where(F.col("text") & ~F.col("only_text"))
            .groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def slot_texts(html: str, template: dict[int, int]) -> list[str]:
    """The texts of a page that are in slots of its host's template, a vector for each token."""
    blocks, _, marked = read_blocks(html)
    own = []
    for place, text in blocks if template else ():
        vector = template.get(_token(place, text))
        around = list(accumulate(place.split("/"), "{}/{}".format))
        while marked and around and around[-1].rpartition("/")[2].partition(".")[0] not in ("article", "main"):
            around.pop()
        if vector is None or all(template.get(_token(outer)) != vector for outer in around):
            own.append(text)
    texts = [text for _, text in blocks]
    if not template or marked and sum(map(len, own)) < (1 - MOST) * sum(map(len, texts)):
        return texts
    return own


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``out``: blocks in page order, joined by line feeds.

    Character references are decoded, and white space in a block becomes one space. Null and empty pages, and
    pages without main text, give an empty text. Pages with a null url share one host. Repeated rows each give a row.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    ensure_checkpoint_dir(pages.sparkSession)
    hosts = host_templates(pages.select(host.alias("host"), F.col(html).alias("html"))).checkpoint()
    if (hosts.agg(F.sum(F.size("template"))).first()[0] or 0) <= SENT:
        hosts = F.broadcast(hosts)
    joined = (pages.withColumn("_host", host)
              .join(hosts.select(F.col("host").alias("_named"), F.col("template").alias("_template")), F.col("_host") == F.col("_named"), "left"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        templates = [{cell["token"]: cell["vector"] for cell in template or ()} for template in batch["_template"].to_pylist()]
        return [pa.array(["\n".join(slot_texts(page or "", template)) for page, template in zip(batch[html].to_pylist(), templates)], pa.string())]

    return add_columns(joined, html, StructType().add(out, "string").toDDL(), run, ("_host", "_named", "_template"))
