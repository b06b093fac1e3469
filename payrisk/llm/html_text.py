"""Extract the main text of web pages.

Line-block distribution: markup is stripped to one line per block, the text
lengths of neighbouring lines are summed over a sliding window, and the main
text runs from where the sums surge to where they dive to nothing. Elements
whose name, class, id or role marks them as page furniture leave empty lines
behind, which end a stretch of text, unless it goes on in the same parent element.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table

#: Elements that hold no article text.
FURNITURE = set("""nav header footer aside form script style noscript template head title button select
    textarea iframe object svg canvas dialog menu""".split())

#: Elements whose content is not markup: only their own end tag ends them.
RAW = {"script", "style", "textarea", "title"}

#: Elements that begin and end a block of text.
BLOCKS = set("""address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())

#: Elements that hold blocks of text, or bare text as a block of its own.
CONTAINERS = set("article center dd details div fieldset main section td th".split())

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Words in class, id or role that mark page furniture.
FURNITURE_WORDS = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo
    promos promotion promotions banner banners cookie cookies consent gdpr notice notices alert alerts popup modal
    overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    sidebar side aside widget related recommended share social comment comments replies reply respond disqus footer
    header masthead topbar toolbar search complementary contentinfo copyright""".split())

#: Words that such names add to those without changing what they mean.
LAYOUT_WORDS = set("""area articles bar block bottom box buttons container content entry form global group holder
    icons inner inline item items left links list main mobile module outer page panel placeholder posts primary
    right row secondary section site slot sticky stories thread top unit wrap wrapper""".split())

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|"
                  # Quotes count after an equals sign only. What is matched is never tried again.
                  r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|$)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: What parts the words of a name: signs, digits and a capital after a small letter.
_WORD_ENDS = re.compile(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])")

#: Lines in a window, and characters in it that mark the surge into a main text.
WINDOW, SURGE = 3, 80


def _names_furniture(names: str) -> bool:
    """Whether one of a class attribute's names, such as ``cookie-notice-box``, stands for
    furniture; ``notice-period`` does not, since it is about something else."""
    for name in names.split():
        words = [word for word in _WORD_ENDS.split(name) if word]
        words = {word.lower() for word in words}
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | LAYOUT_WORDS:
            return True
    return False


def _is_furniture(name: str, attributes: str) -> bool:
    return name in FURNITURE or name not in ("html", "body", "article", "main") and any(
        _names_furniture("".join(m.groups(""))) for m in _NAMES.finditer(attributes))


def page_lines(page: str) -> list[tuple[str, bool, tuple[int, ...]]]:
    """(text, inside an article or main element, parents) of each block; empty where furniture was.

    The parents are the numbers of the containers that the block may be a part of:
    that around a paragraph; for bare text its container and the one around that.
    The page's body holds its header and footer too, so only paragraphs have it.
    """
    lines: list[tuple[str, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    depth = 0                  # open article and main elements
    skipped, nested = "", 0    # the furniture element being left out
    around = [("", 0)]         # open containers and their numbers, the body first
    names = Counter()          # how many of each are open
    bare = True                # no paragraph or the like is open in the container
    opened = 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            parents = tuple(n for _, n in around[-2:] if n) if bare else (around[-1][1],)
            lines.append((text, depth > 0, parents))
        parts.clear()

    at = 0
    while tag := _TAG.search(page, at):
        if not skipped:
            parts.append(page[at:tag.start()])
        at = tag.end()
        closes, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if skipped and not (name in ("article", "main") and not closes and skipped != name):
            nested += (name == skipped) * (-1 if closes else 1)
            if nested:
                continue
            skipped = ""
            continue
        # An article ends furniture that was never closed.
        skipped = ""
        if not closes and name not in VOID and _is_furniture(name, attributes):
            end_block()
            lines.extend([("", depth > 0, ())] * WINDOW)
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not attributes.endswith("/"):
                skipped, nested = name, 1
        elif name in BLOCKS:
            end_block()
            if name in ("article", "main"):
                depth = max(0, depth + (-1 if closes else 1))
            bare = bool(closes) or name in CONTAINERS or name in ("html", "body", "hr")
            if name in CONTAINERS and not closes:
                opened += 1
                around.append((name, opened))
                names[name] += 1
            elif names[name]:
                while (last := around.pop()[0]) != name:
                    names[last] -= 1
                names[name] -= 1
        elif name == "br":
            parts.append(" ")
    if not skipped:
        parts.append(page[at:])
    end_block()
    return lines


def _peak(lengths: list[int]) -> int:
    """The largest sum of lengths in a window."""
    return max((sum(lengths[i:i + WINDOW]) for i in range(len(lengths))), default=0)


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by line feeds; empty if there is none."""
    lines = page_lines(page or "")
    # An article element holds the text, unless it is a teaser beside a longer one.
    marked, other = (_peak([len(text) * (within == inner) for text, within, _ in lines]) for inner in (True, False))
    inside = marked >= SURGE or marked > 0 and marked >= other
    # In an article every stretch belongs to it; elsewhere a stretch has to surge.
    surge = 1 if inside else SURGE
    texts = [text if within == inside else "" for text, within, _ in lines]
    lengths = [len(text) for text in texts]
    stretches: list[tuple[int, int, int]] = []    # peak, first line, end
    broken: dict[int, int] = {}                   # the first line in each parent that ends a stretch
    start = 0
    while start < len(texts):
        if not lengths[start]:
            start += 1
            continue
        dive, peak = start, 0
        while window := sum(lengths[dive:dive + WINDOW]):
            peak, dive = max(peak, window), dive + 1
        # Furniture between two blocks of one parent interrupts a text, but does not end it.
        first, back = start, min((broken[n] for n in lines[start][2] if n in broken), default=start)
        while stretches and stretches[-1][2] > back:
            before, first, _ = stretches.pop()
            peak = max(peak, before)
        stretches.append((peak, first, dive))
        for n in lines[dive - 1][2]:
            broken.setdefault(n, dive - 1)
        start = dive
    # A page of short lines only has its largest stretch as its text.
    surge = min(surge, max((peak for peak, *_ in stretches), default=0))
    return "\n".join(text for peak, first, end in stretches if peak >= surge
                     for text in texts[first:end] if text)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``text`` is empty for a null, empty or textless page and ``n_chars`` counts
    its code points. Character references are decoded and white space within a
    block becomes one space. Repeated rows stay and an empty table gives none.
    Other columns are ignored.
    """
    extract = F.pandas_udf(_main_texts, "string")
    return (pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
                 .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_pages(table(spark, sf_dir, "pages"))
