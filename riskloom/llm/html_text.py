"""Main text of web pages by consensus within each host.

A page's containers are scored by the share of its readable text that they hold; the
smallest one with most of the text, widened to hold the first heading, is its vote.
Votes are counted in Spark per host and generalised path of tags and classes, and every
page of the host is then extracted by the winning path, so single odd pages do not decide.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow import add_columns

#: Share of a page's readable text that its container must hold.
MOST_TEXT = 0.8

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes"}
DROPPED = RAW | {"head", "nav", "header", "footer", "aside", "form", "noscript", "template", "svg", "button", "select",
                 "dialog", "menu", "object", "canvas", "audio", "video"}
CONTAINERS = {"html", "body", "div", "article", "section", "main", "ul", "ol", "li", "table", "tbody", "thead", "tr",
              "td", "th", "blockquote", "figure", "dl", "center", "details", "fieldset"}
BREAKS = CONTAINERS | DROPPED | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "dt", "dd", "figcaption",
                                 "caption", "address", "summary", "hgroup"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
#: Words of class names and ids that mark what surrounds an article.
NOISE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
         "cookie", "cookies", "consent", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "signup",
         "sidebar", "comment", "comments", "disqus", "replies", "menu", "nav", "navbar", "navigation", "breadcrumb",
         "breadcrumbs", "footer", "header", "masthead", "share", "sharing", "social", "related", "recommended", "login",
         "search", "complementary", "contentinfo", "alert"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.X)
#: Words that go with those in compound names, such as "sidebar-left" or "related-posts".
NEUTRAL = {"area", "articles", "bar", "block", "bottom", "box", "container", "group", "inner", "item", "items", "left", "links",
           "list", "main", "outer", "page", "panel", "posts", "right", "section", "site", "slot", "top", "widget", "wrap", "wrapper"}

_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


def _attributes(rest: str) -> dict[str, str]:
    """The attributes of a tag, names in lower case."""
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)} if rest else {}


def _is_hidden(names: dict[str, str]) -> bool:
    return ("hidden" in names or names.get("aria-hidden", "").lower() == "true"
            or _NOT_SHOWN.search(names.get("style", "")) is not None)


def _surrounds(tag: str, names: dict[str, str]) -> bool:
    """Whether an element is named like what surrounds an article.

    A name counts as a whole: "related-work" or "has-sidebar" says something else than its
    part.  The id of a heading or paragraph is a place to link to and says nothing.
    """
    found = [names.get("class", ""), names.get("role", ""), names.get("id", "") if tag in CONTAINERS else ""]
    for name in " ".join(found).lower().split():
        parts = set(re.split(r"[^a-z]+", name)) - {""}
        if parts & NOISE and parts <= NOISE | NEUTRAL:
            return True
    return False


def _step(tag: str, names: dict[str, str]) -> str:
    """A tag with its classes, numbers generalised."""
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", names.get("class", "")).lower().split())])


#: Groups that the pages of each host are dealt to when they are extracted.
HOST_PARTS = 32


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, str]]:
    """``(path of containers, innermost block tag, text)`` of every readable block, in page order.

    Elements named like what surrounds an article are left out, unless they wrap the article.
    """
    blocks, words, kind, n_named = [], [], "p", 0
    # Containers, dropped and suspiciously named elements: tag, step ("" if none), whether dropped, number if named so.
    stack: list[tuple[str, str, bool, int]] = []
    dropped, at, page = 0, 0, page or ""

    def flush() -> None:
        text = " ".join("".join(words).split())
        if text:
            path, named = [], []
            for _, step, _, number in stack:
                if number:
                    named.append((number, len(path)))
                if step:
                    path.append(step)
            blocks.append((tuple(path), kind, text, named))
        words.clear()

    while at < len(page):
        found = _TAG.search(page, at)
        if not dropped:
            words.append(unescape(page[at:found.start() if found else len(page)]))
        if not found:
            break
        at = found.end()
        closing, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" and not dropped:
            words.append(" ")
        if tag in BREAKS and not dropped:
            flush()
            kind = "p" if closing else tag
        if closing:
            if any(entry[0] == tag for entry in stack):
                if not dropped and tag not in BREAKS:
                    flush()
                while True:
                    open_tag, _, was_dropped, _ = stack.pop()
                    dropped -= was_dropped
                    if open_tag == tag:
                        break
            continue
        if tag in VOID or rest.endswith("/") and tag not in BREAKS:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "body":  # whatever was left open before it has ended
            stack, dropped = [s for s in stack if s[0] == "html"], 0
        names = _attributes(rest)
        outer = tag in ("html", "body")
        if tag in DROPPED or not outer and _is_hidden(names):
            if not dropped:
                flush()
            stack.append((tag, "", True, 0))
            dropped += 1
            continue
        named = not outer and _surrounds(tag, names)
        if named and not dropped:
            flush()
        if named or tag in CONTAINERS:
            n_named += bool(named)
            stack.append((tag, _step(tag, names) if tag in CONTAINERS else "", False, n_named if named else 0))
    if not dropped:
        flush()
    return _without_surroundings(blocks)


def _holds_article(steps: tuple[str, ...]) -> bool:
    return any(step.split(".")[0] in ("article", "main") for step in steps)


def _without_surroundings(blocks: list[tuple]) -> list[tuple[tuple[str, ...], str, str]]:
    """The blocks outside suspiciously named elements, and those in such elements that wrap the article.

    An element wraps it if it holds an article or main, or most of the text, and no
    article or main stands outside all such elements.
    """
    wrappers = set()
    if any(named for *_, named in blocks) and not any(_holds_article(path) for path, _, _, named in blocks if not named):
        held: dict[int, int] = defaultdict(int)
        for path, _, text, named in blocks:
            for number, depth in named:
                held[number] += len(text)
                if _holds_article(path[depth:]):
                    wrappers.add(number)
        least = MOST_TEXT * sum(len(text) for _, _, text, _ in blocks)
        wrappers.update(number for number, size in held.items() if size >= least)
    return [(path, kind, text) for path, kind, text, named in blocks if all(number in wrappers for number, _ in named)]


def best_container(blocks: list[tuple[tuple[str, ...], str, str]]) -> tuple[str, ...]:
    """The path of the smallest container with most of the text and the first heading.

    It is widened while the container around it has paragraphs of its own, such as a lead
    before the inner container or a last paragraph after it; the whole page has not.
    """
    for path, _, _ in blocks:
        for name in ("article", "main"):
            if any(step.split(".")[0] == name for step in path):
                blocks = [b for b in blocks if any(step.split(".")[0] == name for step in b[0])]
                cut = {b[0][:next(i for i, s in enumerate(b[0]) if s.split(".")[0] == name) + 1] for b in blocks}
                return max(sorted(cut), key=lambda c: sum(len(t) for p, _, t in blocks if p[:len(c)] == c))
    held: dict[tuple[str, ...], int] = defaultdict(int)
    for path, _, text in blocks:
        for n in range(len(path) + 1):
            held[path[:n]] += len(text)
    least = MOST_TEXT * held[()]
    best = max((c for c in held if held[c] >= least), key=lambda c: (len(c), held[c], c), default=())
    heading = next((path for path, kind, _ in blocks if kind == "h1"), best)
    while heading[:len(best)] != best:
        best = best[:-1]
    own = {path for path, kind, _ in blocks if kind in PROSE}
    while len(best) > 1 and best[:-1] in own and best[-2].split(".")[0] not in ("html", "body"):
        best = best[:-1]
    return best


def main_text(page: str | None, path: str | None) -> str:
    """The text under ``path``, or under the page's own best container if the page lacks that path."""
    blocks = page_blocks(page)
    wanted = tuple(path.split(" ")) if path else ()
    inside = [text for steps, _, text in blocks if steps[:len(wanted)] == wanted] if wanted else []
    if not inside:
        wanted = best_container(blocks)
        inside = [text for steps, _, text in blocks if steps[:len(wanted)] == wanted]
    return "\n\n".join(inside)


def extract_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                  keep: list[str] | None = None) -> DataFrame:
    """``pages`` (or its columns ``keep``) with ``text``: the article without what surrounds it.

    Null and empty pages give an empty text.  Pages without a host vote together.
    Equal votes go to the alphabetically last path.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() != "text"]
    hosted = pages.withColumn("_host", host)
    votes = add_columns(hosted, html_col, "_path string", lambda: lambda rows: [
        (" ".join(best_container(page_blocks(page))),) for page in rows], ["_host"])
    winners = (votes.where("_path <> ''").groupBy("_host", "_path").count()
               .groupBy("_host").agg(F.max(F.struct("count", "_path"))["_path"].alias("_path")))
    page = F.struct(F.col(html_col).alias("html"), F.col("_path").alias("path"))
    # A host can hold a large share of all pages, so its pages meet its path in many groups.
    part = F.pmod(F.xxhash64(url_col, html_col), F.lit(HOST_PARTS)).cast("int")
    winners = winners.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    hosted = hosted.withColumn("_part", part)
    return add_columns(hosted.join(winners, ["_host", "_part"], "left").withColumn("_page", page), "_page", "text string",
                       lambda: lambda rows: [(main_text(r["html"], r["path"]),) for r in rows], kept)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
