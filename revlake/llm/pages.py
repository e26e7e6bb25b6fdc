"""Main text of web pages, with a suffix array per host.

A page becomes a stream of text blocks.  Markup tells what it can: blocks of menus,
headers, footers, sidebars, forms, notices, adverts and comments are no main text,
and blocks inside an article container are, also where only a wrapper around the
container looks like such a part.  A form counts by its controls: one that holds a
page's text is a wrapper.  For the rest, the token streams of a
host's pages are concatenated and sorted as a suffix array; long runs that stand on
several distinct pages are boilerplate, and unique runs are kept.  A page with an
article container is that container's text; other pages are their unique blocks.

A host with much text is dealt by page id into groups of about ``group_bytes``, so
a large host is never one task.  Its groups add up on how many distinct pages each run
stands, so the answer does not depend on the size of the host.

Defined cases: null or empty html gives an empty text; a page without a valid url
belongs to the host ''; repeated rows are judged one by one, and copies of a page
count as one when repeats are sought; other columns are ignored.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

GROUP_BYTES = 8 << 20
# Large hosts that are sent to every task at most.
SHORT_LIST = 50_000
RUN_TOKENS = 5
DISTINCT_PAGES = 3

# A comment, a tag, or another declaration.  A quote opens a value only right after an equals sign.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?][^>]*>""", re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is no text of the page.
SKIPPED = {"script", "style", "template", "noscript", "title", "textarea", "iframe", "select", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
# Elements that end where the next one of their kind, or any other block, begins.
OPEN_ENDED = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
# Parts of a page in which even an article is no main text.
CLOSED_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog", "button"}
CLOSED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "commentlist", "commentsarea",
    "commentslist", "commentssection", "complementary", "contentinfo", "disqus", "footer", "related", "relatedarticles",
    "relatedposts", "sidebar", "sitefooter", "sponsor", "sponsored",
}
# Other whole names of a class, id or role, without hyphens, that mark a part as no main text.
NOISE_NAMES = {
    "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookiebanner", "cookiebar", "cookieconsent",
    "cookienotice", "cookies", "mainmenu", "mainnav", "menu", "modal", "nav", "navbar", "navigation", "navmenu",
    "newsletter", "notice", "popup", "promo", "share", "sharebuttons", "sharing", "sitenav", "social", "sociallinks",
    "subscribe", "toolbar", "widget",
}
# Hyphenated names of a part that holds readers' comments, such as post-comments or comments-list.
READER_COMMENTS = re.compile(
    r"(?!(?:has|no|with|without|show|hide|allow)[-_])(?:\w[\w-]*[-_])?comments?"
    r"(?:[-_](?:area|block|box|container|feed|list|section|thread|wrapper|\d+))?"
)
CONTROLS = {"input", "select", "textarea", "button"}
# A form around one of these wraps a page.
PAGE_PARTS = {"article", "main", "nav", "header", "footer", "h1"}
# Words that a form has per control at most; one with more text wraps a page too.
FORM_WORDS = 10


def _zone(name: str, attributes: str, outer: str) -> str:
    """Zone of an element that begins in the zone ``outer``."""
    if outer == "closed" or name in ("body", "html"):
        return outer
    if name in ("article", "main"):
        return "main"
    values = " ".join(_NAMED.findall(attributes)) if "=" in attributes else ""
    written = re.sub("[\"']", " ", values.lower()).split()
    names = {re.sub("[-_]", "", value) for value in written}
    if name in CLOSED_ELEMENTS or names & CLOSED_NAMES:
        return "closed"
    # Inline elements of such names colour the comments of program code.
    if name not in INLINE and any("comment" in value and READER_COMMENTS.fullmatch(value) for value in written):
        return "closed"
    return "noise" if (name == "header" and outer != "main") or names & NOISE_NAMES else outer


def page_blocks(source: str) -> list[tuple[str, str]]:
    """Blocks of a page in order, each with ``main``, ``noise`` or ``open``."""
    blocks: list[tuple[str, str, int]] = []
    # Name, zone and form of every open element; form 0 is none.
    stack: list[tuple[str, str, int]] = []
    parts: list[str] = []
    # Words that each form may have, and those it has.
    allowed, words = [0], [0]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, zone, form = stack[-1] if stack else ("", "open", 0)
            blocks.append((text, zone, form))
            words[form] += len(text.split())
        parts.clear()

    at = 0
    while tag := _TAG.search(source, at):
        parts.append(source[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        form = stack[-1][2] if stack else 0
        if form and not tag[1]:
            if name in PAGE_PARTS:
                allowed[form] = -1
            elif name in CONTROLS and allowed[form] >= 0 and "hidden" not in tag[3].lower():
                allowed[form] += FORM_WORDS
        if name in SKIPPED and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if name in VOID or name in SKIPPED:
            continue
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    zone = stack[-1][1]
                    if name in INLINE and zone != (stack[depth - 1][1] if depth else "open"):
                        end_block()
                    del stack[depth:]
                    break
            continue
        if name not in INLINE:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in OPEN_ENDED:
                    closes = OPEN_ENDED[stack[depth][0]]
                    if closes is None or name in closes:
                        del stack[depth:]
                        break
                if stack[depth][0] not in INLINE:
                    break
        outer, form = stack[-1][1:] if stack else ("open", 0)
        zone = _zone(name, tag[3], outer)
        if name in INLINE and zone != outer:
            end_block()
        if name in ("article", "main"):
            form = 0
        elif name == "form":
            form = len(words)
            allowed.append(FORM_WORDS)
            words.append(0)
        stack.append((name, zone, form))
    parts.append(source[at:])
    end_block()
    return [
        (text, "noise" if zone == "closed" or (form and words[form] <= allowed[form]) else zone)
        for text, zone, form in blocks
    ]


def suffix_order(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` tokens or more, and each one's rank by them."""
    rank, size = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while size < depth:
        step = min(size, depth - size)
        after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))[: len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1].astype(np.int64)
        size += step
    return np.argsort(rank, kind="stable"), rank


def _sorted_runs(streams: list[list[str]], run: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank of the run of tokens that begins at each place, and the distinct stream it lies in."""
    copies = {}
    owner_of = [copies.setdefault(tuple(s), len(copies)) for s in streams]
    ids: dict[str, int] = {}
    flat, owner = [], []
    for i, stream in enumerate(streams):
        # A token of its own ends each stream, so that no run crosses pages.
        flat += [ids.setdefault(t, len(ids)) for t in stream] + [-i - 1]
        owner += [owner_of[i]] * (len(stream) + 1)
    return suffix_order(np.array(flat, np.int64), run)[1], np.array(owner)


def _covered(streams: list[list[str]], starts: np.ndarray, run: int) -> list[np.ndarray]:
    """Per stream, which tokens lie in a run that begins at one of ``starts``."""
    ends = np.cumsum([len(s) + 1 for s in streams])
    covered = np.zeros(ends[-1] + run, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + run, -1)
    covered = np.cumsum(covered) > 0
    return [covered[e - len(s) - 1 : e - 1] for e, s in zip(ends, streams, strict=True)]


def repeated_tokens(streams: list[list[str]], run: int, pages: int) -> list[np.ndarray]:
    """Per stream, which tokens lie in a run of ``run`` tokens that ``pages`` distinct streams share."""
    rank, owner = _sorted_runs(streams, run)
    sharing = pd.Series(owner).groupby(rank).nunique().to_numpy()
    return _covered(streams, np.flatnonzero(sharing[rank] >= pages), run)


def run_hashes(streams: list[list[str]], run: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which a whole run begins, and the hash of each run, equal in every process."""
    tokens = np.array([t for s in streams for t in [*s, ""]], object)
    hashed = np.concatenate((pd.util.hash_array(tokens), np.zeros(run, np.uint64)))
    total = np.zeros(len(tokens), np.uint64)
    for step in range(run):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashed[step : step + len(tokens)]
    ends = np.cumsum([len(s) + 1 for s in streams])
    left = np.repeat(ends, [len(s) + 1 for s in streams]) - 1 - np.arange(len(tokens))
    places = np.flatnonzero(left >= run)
    return places, total[places].view(np.int64)


def _streams(group: pd.DataFrame) -> list[list[str]]:
    return [[t for block in blocks for t in block["text"].split()] for blocks in group["rest"]]


def _group_runs(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of one group of a large host, each with up to ``DISTINCT_PAGES`` distinct pages that have it.

    ``part`` is set where a page without an article container has the run.
    """
    if group["groups"].iloc[0] <= 1:
        return pd.DataFrame(columns=["host", "run", "page", "part"], dtype=object)
    streams = _streams(group)
    sizes = [len(s) + 1 for s in streams]
    places, hashed = run_hashes(streams, RUN_TOKENS)
    page = np.repeat(pd.util.hash_array(np.array([" ".join(s) for s in streams], object)).view(np.int64), sizes)
    undecided = np.repeat(group["main"].isna().to_numpy(), sizes)
    runs = pd.DataFrame(
        {"rank": _sorted_runs(streams, RUN_TOKENS)[0][places], "run": hashed, "page": page[places], "asks": undecided[places]}
    )
    runs["asks"] = runs.groupby("rank")["asks"].transform("any")
    runs = runs.drop_duplicates(["rank", "page"])
    runs = runs[runs.groupby("rank").cumcount() < DISTINCT_PAGES]
    part = pd.Series(group["part"].iloc[0], runs.index, "Int64").where(runs["asks"])
    return pd.DataFrame({"host": group["host"].iloc[0], "run": runs["run"], "page": runs["page"], "part": part})


def _main_texts(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Texts of the pages of one host, or of a part of it with the ``known`` repeated runs of the whole."""
    if group.empty:
        return pd.DataFrame(columns=["page_id", "url", "text"], dtype=object)
    streams = _streams(group)
    if group["groups"].iloc[0] <= 1:
        covered = repeated_tokens(streams, RUN_TOKENS, DISTINCT_PAGES)
    else:
        places, hashed = run_hashes(streams, RUN_TOKENS)
        covered = _covered(streams, places[np.isin(hashed, known["run"].to_numpy(np.int64))], RUN_TOKENS)
    texts = []
    for main, rest, repeated in zip(group["main"], group["rest"], covered, strict=True):
        at, unique = 0, []
        for block in rest:
            size = len(block["text"].split())
            if not block["noise"] and 2 * repeated[at : at + size].sum() <= size:
                unique.append(block["text"])
            at += size
        texts.append("\n\n".join(unique) if main is None else main)
    return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts})


def extract_main_text(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (``page_id``, ``url``, ``html``)."""

    @pandas_udf("main string, rest array<struct<text:string,noise:boolean>>")
    def parse(sources: pd.Series) -> pd.DataFrame:
        rows = []
        for source in sources:
            blocks = page_blocks(source or "")
            main = [text for text, zone in blocks if zone == "main"]
            rest = [{"text": text, "noise": zone == "noise"} for text, zone in blocks if zone != "main"]
            rows.append(("\n\n".join(main) if main else None, rest))
        return pd.DataFrame(rows, columns=["main", "rest"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    sized = pages.select("page_id", "url", "html", host.alias("host"))
    # Only hosts of more than one group need an entry; a short list of them spares a shuffle of the pages.
    large = (
        sized.groupBy("host")
        .agg(F.ceil(F.sum(F.octet_length("html")) / group_bytes).alias("groups"))
        .filter("groups > 1")
    )
    listed = large.limit(SHORT_LIST + 1).count() <= SHORT_LIST
    parsed = (
        sized.join(F.broadcast(large) if listed else large, "host", "left")
        .fillna(1, ["groups"])
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups")))
        .withColumn("parsed", parse("html"))
        .select("page_id", "url", "host", "part", "groups", "parsed.main", "parsed.rest")
    )
    # Groups of a large host add up their pages by run; each gets back the repeated runs that it asks for.
    repeated = (
        parsed.groupBy("host", "part")
        .applyInPandas(_group_runs, "host string, run long, page long, part long")
        .groupBy("host", "run")
        .agg(F.collect_set("page").alias("pages"), F.collect_set("part").alias("parts"))
        .filter(F.size("pages") >= DISTINCT_PAGES)
        .select("host", F.explode("parts").alias("part"), "run")
    )
    return (
        parsed.groupBy("host", "part")
        .cogroup(repeated.groupBy("host", "part"))
        .applyInPandas(_main_texts, "page_id long, url string, text string")
    )
