"""Main text of web pages by wrappers inferred for each host.

A page is a sequence of text blocks, each named by the path of elements around it.
The pages of one host come from few templates. Their sequences are aligned one after
another into a union-free regular expression: neighbours that repeat become repeated
groups, blocks that only some pages have become optional, and texts that differ
between pages become slots. The wrapper then tells which paths hold the article.

Only distinct forms of a host are aligned. Repeats are folded first, so a host with
very many pages still has few forms, and they are counted before the shuffle.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.session import cut_lineage

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that never hold the article's text.
ASIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button select head".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo "
                        "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every block with text, in page order. Elements left open end
    with the element around them; a new paragraph or item ends an open one."""
    open_elements: list[tuple[str, str]] = []
    blocks, pieces, at = [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(("/".join(label for _, label in open_elements), text))
        pieces.clear()

    for token in _TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        end_block()
        if token["close"]:
            if name in (names := [n for n, _ in open_elements]):
                del open_elements[len(names) - 1 - names[::-1].index(name):]
        elif name not in VOID:
            if open_elements and open_elements[-1][0] == "p" or name in ("li", "tr", "td", "dt", "dd") and open_elements \
                    and open_elements[-1][0] == name:
                open_elements.pop()
            words = sorted({w.lower() for found in _NAMES.findall(token["rest"]) for w in re.findall(r"[A-Za-z]+", "".join(found))})
            open_elements.append((name, ".".join([name, *words])))
    pieces.append(page[at:])
    end_block()
    return blocks


def fold(paths: list[str], longest: int = 6) -> list[list]:
    """A page's form: [body, repeated, optional] items, with neighbours that repeat
    as one. A body is a path or a list of items."""
    items: list[list] = []
    for path in paths:
        items.append([path, False, False])
        merged = True
        while merged:
            merged = False
            for n in range(1, min(longest, len(items) // 2) + 1):
                if [_body(i) for i in items[-n:]] == [_body(i) for i in items[-2 * n:-n]]:
                    group = align(items[-2 * n:-n], items[-n:])
                    items[-2 * n:] = [[group[0][0], True, False]] if n == 1 else [[group, True, False]]
                    merged = True
                    break
            if not merged and len(items) > 1 and isinstance(items[-2][0], list):
                last = items[-2][0][-1]  # one more of what ends the group before
                if last[1] and _body(last) == _body(items[-1]):
                    items.pop()
    return items


def _body(item: list):
    """What an item matches, whatever it says of repeats and options."""
    return item[0] if isinstance(item[0], str) else tuple(_body(i) for i in item[0])


def align(a: list[list], b: list[list]) -> list[list]:
    """The narrowest sequence of items that matches what ``a`` or ``b`` matches, by
    longest common subsequence; what only one side has becomes optional."""
    x, y = [_body(i) for i in a], [_body(i) for i in b]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if x[i] == y[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i] == y[j]:
            body = a[i][0] if isinstance(a[i][0], str) else align(a[i][0], b[j][0])
            out.append([body, a[i][1] or b[j][1], a[i][2] or b[j][2]])
            i, j = i + 1, j + 1
        elif j == len(y) or i < len(x) and best[i + 1][j] >= best[i][j + 1]:
            out.append([a[i][0], a[i][1], True])
            i += 1
        else:
            out.append([b[j][0], b[j][1], True])
            j += 1
    return out


def as_regex(items: list[list]) -> str:
    """A wrapper in regular-expression notation."""
    def one(body, repeated: bool, optional: bool) -> str:
        text = f"<{body}>" if isinstance(body, str) else f"({as_regex(body)})"
        return text + {(0, 0): "", (1, 0): "+", (0, 1): "?", (1, 1): "*"}[repeated, optional]
    return " ".join(one(*item) for item in items)


def _paths(items: list[list]) -> list[str]:
    return [p for body, _, _ in items for p in ([body] if isinstance(body, str) else _paths(body))]


@lru_cache(maxsize=1 << 16)
def _part(path: str) -> str:
    """``article`` for a path inside an article or main element, ``aside`` for one that
    never holds the article's text, else ``page``."""
    labels = [label.split(".") for label in path.split("/")]
    start = next((i for i, label in enumerate(labels) if ARTICLE & set(label)), None)
    page_header = any(label[0] == "header" for label in labels[:start])
    if page_header or any(label[0] in ASIDE_ELEMENTS or ASIDE_WORDS & set(label[1:]) for label in labels):
        return "aside"
    return "page" if start is None else "article"


def _around(path: str) -> str:
    return path.rpartition("/")[0]


def plain_bodies(chars: dict[str, int], longest: dict[str, int], constant: set[str]) -> list[list[str]]:
    """Paths that hold the article on pages without an article or main element: one list
    for each element around texts, slots only. First come the elements that have the
    longest text on most pages; a page's article is in the first that it has."""
    kept = [p for p in chars if _part(p) == "page"]
    slots = sorted([p for p in kept if p not in constant] or kept)
    sizes: dict[str, tuple[int, int]] = {}
    for path in slots:
        pages, size = sizes.get(_around(path), (0, 0))
        sizes[_around(path)] = pages + longest.get(path, 0), size + chars[path]
    return [[p for p in slots if _around(p) == body or p.startswith(body + "/")]
            for body in sorted(sizes, key=lambda a: (sizes[a], a), reverse=True)]


def _wanted_paths(paths: set[str], article: list[str], bodies: list[list[str]]) -> set[str]:
    """Which of a page's ``paths`` hold its article."""
    return paths & set(article) or next((found for body in bodies if (found := paths & set(body))), set())


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def _digest(texts: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"host": [], "form": [], "path": [], "chars": [], "mark": [], "page": [], "longest": []}
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            blocks = page_blocks(page or "")
            by_path: dict[str, list[str]] = {}
            for path, text in blocks:
                by_path.setdefault(path, []).append(text)
            if blocks:
                by_path = {"": [], **by_path}
            form = json.dumps(fold([path for path, _ in blocks]))
            plain = not any(_part(path) == "article" for path in by_path)
            sizes: dict[str, int] = {}
            for path, texts in by_path.items():
                if path and _part(path) == "page":
                    sizes[_around(path)] = sizes.get(_around(path), 0) + sum(map(len, texts))
            body = max(sizes, key=lambda a: (sizes[a], a), default=None)
            lead = next((p for p in by_path if p and _part(p) == "page" and _around(p) == body), None)
            whole = _digest([text for path, text in blocks if _part(path) == "page"]) if plain else None
            for path, texts in by_path.items():
                rows["host"].append(host)
                rows["form"].append(None if path else form)
                rows["path"].append(path)
                rows["chars"].append(sum(map(len, texts)))
                rows["mark"].append(_digest(texts) if path and plain else None)
                rows["page"].append(whole if path else None)
                rows["longest"].append(int(plain and path == lead))
        yield pa.record_batch({"host": pa.array(rows["host"], pa.string()), "form": pa.array(rows["form"], pa.string()),
                               "path": pa.array(rows["path"], pa.string()), "chars": pa.array(rows["chars"], pa.int64()),
                               "mark": pa.array(rows["mark"], pa.int64()), "page": pa.array(rows["page"], pa.int64()),
                               "longest": pa.array(rows["longest"], pa.int64())})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, article, bodies): each host's wrapper as a regular expression over
    block paths, the paths inside article or main elements, and for pages without such
    an element the ``plain_bodies``. A text is constant if pages that differ have it."""
    parts = (pages.select(_host("url").alias("host"), "html")
             .mapInArrow(_forms, "host string, form string, path string, chars long, mark long, page long, longest long")
             .groupBy("host", "form", "path")
             .agg(F.sum(F.when(F.col("mark").isNotNull(), F.col("chars"))).alias("chars"), F.sum("longest").alias("longest"),
                 F.coalesce((F.min("mark") == F.max("mark")) & (F.min("page") < F.max("page")), F.lit(False)).alias("constant")))

    def infer(host: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[list] = []
        for n, form in enumerate(sorted(host["form"].dropna(), key=lambda f: (len(f), f))):
            wrapper = align(wrapper, json.loads(form)) if n else json.loads(form)
        plain = host[host["chars"].notna() & (host["path"] != "")]
        chars, longest = (dict(zip(plain["path"], plain[c].astype(int), strict=True)) for c in ("chars", "longest"))
        return pd.DataFrame({"host": host["host"].iloc[:1], "wrapper": [as_regex(wrapper)],
                             "article": [[p for p in dict.fromkeys(_paths(wrapper)) if _part(p) == "article"]],
                             "bodies": [plain_bodies(chars, longest, set(plain["path"][plain["constant"]]))]})

    return parts.groupBy("host").applyInPandas(infer, "host string, wrapper string, article array<string>, bodies array<array<string>>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` has the article's blocks in page order, with an empty line between them,
    character references decoded and white space inside a block as single spaces. A
    null or empty page, or one without an article, has an empty text. Pages without
    a usable url share one wrapper. Broken markup is read as far as it goes.
    """
    # Written first, so that Spark knows the size and broadcasts the wrappers only if they are small.
    wrappers = cut_lineage(infer_wrappers(pages).select("host", "article", "bodies"))
    joined = (pages.select("page_id", "url", "html", _host("url").alias("host")).join(wrappers, "host", "left")
              .select("page_id", "url", "html", "article", "bodies"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, article, bodies in zip(*(batch[c].to_pylist() for c in ("html", "article", "bodies")), strict=True):
                blocks = page_blocks(page or "")
                wanted = _wanted_paths({path for path, _ in blocks}, article or [], bodies or [])
                texts.append("\n\n".join(text for path, text in blocks if path in wanted))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
