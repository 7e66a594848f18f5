"""The main text of web pages, by rules over text blocks in two passes.

The first pass looks at each block alone: its share of stop words, its length and the
share of its text that is linked decide for good or bad, or leave it open.  In the second
pass open blocks take the label of the nearest decided neighbours.  An article element has
its own say: all of it is text but the parts that are marked as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import free_name

# Elements that start a block of their own.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
# Elements whose content is never text of the page.
UNSEEN = set("script style noscript template iframe object svg math head title canvas audio video select textarea".split())
# What a page's head may hold; anything else ends it, as its closing tag is optional.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template head".split())
# Elements that hold something else than the article.
ASIDE = set("nav footer aside menu dialog button".split())
# Words in class, id or role that say the same of an element, as a form does, unless it is around the article.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter
notice notices notification pagination popup promo promoted related respond search share sharing sidebar social sponsor
sponsored subscribe subscription toolbar widget widgets""".split())
# Words that may stand beside them in such a name, as in "comment-list" or "site-footer"; others, as in
# "social-history", make it a name for something else.
BESIDE = set("""area article articles bar block body bottom box button buttons center col column container content count feed
fixed form global group header icon icons inline inner item items label left link links list main message outer page panel
policy post posts primary replies reply right row secondary section signup site slot stories text thread title top unit
wrap wrapper""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Frequent function words in English, German, French and Spanish.
STOP_WORDS = set("""a about after all an and are as at be been but by can for from had has have he her his if in into is it
its more no not of on one or our out she so some than that the their them then there these they this to up was we were
what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich
ihr im in ist mit nach nicht noch nur oder sein sich sie sind so über um und uns von vor war wenn wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas plus
pour qu que qui sa se ses son sont sur un une vous y
al como con de del desde el ella en entre era es esta este fue ha hay la las le lo los me más muy no o para pero por que
se si sin sobre son su sus también un una uno y ya""".split())

MAX_LINKED = 0.3  # share of linked text from which a block is navigation
SHORT, LONG = 70, 200  # characters
SOME_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.25
WORD = re.compile(r"[^\W\d_]+")
NAME = re.compile(r"[a-z]{2,}")
STATE = re.compile(r"(?<![a-z])(has|no|with|without)[-_]+\S*")  # tells what an element has, not what it is
GOOD, BAD, OPEN = "good", "bad", "open"
FEW_STOP_WORDS = 0.05  # share from which a page's language is taken to be one of those above
LONG_BYTES = 160  # of a paragraph in another language, where a character may be a letter or a word
IN_MAIN, IN_ARTICLE = 1, 2


def names_aside(value: str) -> bool:
    """Does a class, id or role say that an element holds something else than the article?"""
    for name in value.lower().split():
        words = set(NAME.findall(STATE.sub(" ", name)))
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | BESIDE:
            return True
    return False


class Page(HTMLParser):
    """Collects the blocks of a page: text, linked characters, aside or not, in the main part or an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, int, frozenset[int]]] = []
        # Element, unseen, aside, article, and which elements around it are asides unless the article is in them.
        self.open: list[tuple[str, bool, bool, int, frozenset[int]]] = []
        self.doubtful: list[bool] = []  # for each such element: is it only a form
        self.around: dict[str, frozenset[int]] = {}  # those around the first main, article and h1 element
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def state(self) -> tuple[bool, bool, int, frozenset[int]]:
        return self.open[-1][1:] if self.open else (False, False, 0, frozenset())

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.linked, *self.state()[1:]))
        self.parts, self.linked = [], 0

    def wrappers(self) -> frozenset[int]:
        """The doubtful elements that are around the article.  On a page without an article or
        main element, these are forms and elements around the heading with most of the text."""
        if "main" in self.around or "article" in self.around:
            return self.around.get("main", frozenset()) | self.around.get("article", frozenset())
        size = Counter()
        for text, _, _, _, inside in self.found:
            size.update(dict.fromkeys(inside, len(text)))
        half = sum(len(block[0]) for block in self.found) / 2
        return frozenset(k for k, n in size.items() if n > half and (self.doubtful[k] or k in self.around.get("h1", ())))

    def blocks(self) -> list[tuple[str, int, bool, int]]:
        wrappers = self.wrappers()
        return [(text, linked, aside or not inside <= wrappers, article) for text, linked, aside, article, inside in self.found]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in BLOCKS:
            self.end_block()
            self.in_link = False
        if tag == "a":
            self.in_link = True
        if tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        unseen, aside, article, inside = self.state()
        hidden = any(key == "hidden" or key == "style" and value and re.search(r"display\s*:\s*none", value) for key, value in attrs)
        unseen = unseen or tag in UNSEEN or hidden
        aside = aside or tag in ASIDE or tag == "header" and not article
        named = any(key in ("class", "id", "role") and value and names_aside(value) for key, value in attrs)
        if tag in ("article", "main"):
            article = max(article, IN_ARTICLE if tag == "article" else IN_MAIN)
            if not (unseen or aside or named):  # one comment or teaser can be an article too
                self.around.setdefault(tag, inside)
        elif tag == "form" or named and tag not in ("body", "html"):
            inside |= {len(self.doubtful)}
            self.doubtful.append(not named)
        elif tag == "h1":
            self.around.setdefault(tag, inside)
        self.open.append((tag, unseen, aside, article, inside))

    def end_head(self, at_once: bool) -> None:
        """Close a head that was left open; ``at_once`` also with elements open in it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == "head":
                del self.open[k:]
                break
            if not at_once:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.in_link = False
        # A closing tag ends what was left open inside its element, but never leaves a block for an inline tag.
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] in BLOCKS and tag not in BLOCKS | UNSEEN:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head(False)
        if not self.state()[0]:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def stop_word_share(texts: list[str]) -> float:
    words = [w for text in texts for w in WORD.findall(text.lower())]
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_label(text: str, linked: int, aside: bool, article: int, known_language: bool) -> str:
    """Judge a block by itself."""
    if aside:
        return BAD
    if article == IN_ARTICLE:
        return GOOD
    if linked > MAX_LINKED * len(text) or "©" in text and len(text) < LONG:
        return BAD
    if not known_language:
        return GOOD if len(text.encode()) >= LONG_BYTES else OPEN
    if len(text) < SHORT:
        return OPEN
    share = stop_word_share([text])
    if share >= MANY_STOP_WORDS or share >= SOME_STOP_WORDS and len(text) >= LONG:
        return GOOD
    return OPEN if article or share >= SOME_STOP_WORDS else BAD


def main_text(html: str) -> str:
    """The good blocks of a page, one per line.

    Open blocks look for decided neighbours on their own side of the article's border
    first: what stands around an article says little about what is in it.
    """
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.blocks()
    prose = [text for text, linked, aside, _ in blocks if not aside and linked <= MAX_LINKED * len(text)]
    known_language = stop_word_share(prose) >= FEW_STOP_WORDS
    labels = [first_label(*block, known_language) for block in blocks]
    count = len(labels)

    def reach(order: range) -> list[tuple[int, str]]:
        """The distance to the last decided block in the same part, and its label."""
        out, near = [(count, OPEN)] * count, {}
        for i in order:
            side = blocks[i][3] > 0
            if labels[i] != OPEN and not (side and blocks[i][2]):
                near[side] = i
            if side in near:
                out[i] = abs(i - near[side]), labels[near[side]]
        return out

    before, after = reach(range(count)), reach(range(count - 1, -1, -1))
    kept = []
    for (text, _, _, article), label, a, b in zip(blocks, labels, before, after):
        if label == OPEN:
            near = {x[1] for x in (a, b) if x[0] == min(a[0], b[0])}
            label = GOOD if GOOD in near or article and BAD not in near else BAD
        if label == GOOD:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the markup.

    A null or empty page, or one without main text, gives an empty text.  Whole pages are
    read, also broken ones.  All other columns stay; if ``text_col`` is one of them, the new
    one gets an underscore added.
    """
    others = [c for c in pages.columns if c != html_col]
    text_col = free_name(others, text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, text_col])

    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html_col}`").cast("string").alias(text_col))
    return rows.mapInArrow(of_batches, rows.schema)
