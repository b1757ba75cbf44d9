"""Quality rules that work on lines first and on documents second.

Every line is held against rules for punctuation, navigation and boilerplate;
menus show in several short lines after each other that no punctuation closes
and some of which are typical of menus.
Lines that fail are removed, and a document that loses too much of its text
this way is rejected, as are very short documents and those that mostly repeat
themselves.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from speechlens.llm.common import add_columns

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected if its removed lines held more than this share of the characters in its words.
MAX_LOST = 0.3
# A line fails if it has more symbols or doubled exclamation marks than this share of its words.
MAX_MARKS_PER_WORD = 0.2
# A line fails if more than this share of its words only says the word before again.
MAX_STUTTERS = 0.3
# Shorter lines are titles, signatures and the like; the marks of a single word prove nothing.
MIN_LINE_WORDS = 3

# So many consecutive entries can make a menu; fewer may be a title, a signature or an address.
MENU_LINES = 5
# Lists of ingredients, names or places look the same, so a menu has two or more of these entries, lower case.
MENU_ENTRIES = frozenset((
    "home", "homepage", "about", "about us", "contact", "contact us", "log in", "login", "sign in", "sign up",
    "register", "my account", "search", "menu", "site map", "sitemap", "help", "faq", "news", "blog", "press", "jobs",
    "careers", "shop", "cart", "products", "services", "privacy", "terms", "cookies", "next", "previous", "share",
    "startseite", "über uns", "kontakt", "impressum", "anmelden", "suche", "warenkorb", "datenschutz",
    "accueil", "à propos", "connexion", "recherche", "panier", "mentions légales",
    "inicio", "sobre nosotros", "contacto", "iniciar sesión", "buscar", "carrito", "aviso legal",
))
# An entry has no more words and characters. Lines of scripts without spaces have few words, but more characters.
ENTRY_WORDS, ENTRY_CHARS = 3, 40

WINDOW = 5
_WHITE = " \t\n\r\x0b\x0c"
_MARKS = re.compile(r"[#*$%&|<>]+|!!+")
# Phrases of page furniture, lower case. A line fails if they have at least this share of its words; prose may name them.
MIN_BOILERPLATE = 0.25
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
_BOILERPLATE = re.compile("|".join(BOILERPLATE))
# What closes a sentence or a line of verse, and what may stand behind it.
_CLOSING = tuple(".,;:!?…–—。，、；：！？।؟،")
_BEHIND = _WHITE + "\"')]”’»“」』）"


def line_fails(line: str) -> bool:
    """Whether a line is navigation, decoration or boilerplate rather than prose."""
    words = line.split()
    furniture = sum(len(phrase.split()) for phrase in _BOILERPLATE.findall(line.lower()))
    if furniture and furniture >= MIN_BOILERPLATE * len(words):
        return True
    if len(words) < MIN_LINE_WORDS:
        return False
    stutters = sum(map(eq, words, words[1:]))
    return stutters > MAX_STUTTERS * len(words) or len(_MARKS.findall(line)) > MAX_MARKS_PER_WORD * len(words)


def is_entry(line: str) -> bool:
    """Whether a line is short and ends without punctuation, like the entries of a menu."""
    line = line.strip(_WHITE)
    return len(line) <= ENTRY_CHARS and len(line.split()) <= ENTRY_WORDS and not line.rstrip(_BEHIND).endswith(_CLOSING)


def failing_lines(lines: list[str]) -> list[bool]:
    """Which of a text's lines fail, by themselves or as part of a menu. Lines of white space must be left out."""
    failing = [line_fails(line) for line in lines]
    begin = 0
    for end, entry in enumerate([*map(is_entry, lines), False]):
        if not entry:
            if end - begin >= MENU_LINES and sum(x.strip(_WHITE).lower() in MENU_ENTRIES for x in lines[begin:end]) > 1:
                failing[begin:end] = [True] * (end - begin)
            begin = end + 1
    return failing


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of five words that occurs at least twice, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    mixed = np.zeros(n, np.int64)
    for i in range(WINDOW):
        mixed = mixed * np.int64(6364136223846793005) + hashes[i : i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int32)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + WINDOW, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def _judge(text: str | None) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    word_chars = len(text) - sum(map(text.count, _WHITE))
    failing = failing_lines(lines)
    lost = sum(len(x) - sum(map(x.count, _WHITE)) for x, bad in zip(lines, failing, strict=True) if bad)
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    kept = not base_failed and lost <= MAX_LOST * word_chars
    fails = iter(failing)
    cleaned = text if not any(failing) else "\n".join(x for x in text.split("\n") if not x.strip(_WHITE) or not next(fails))
    return (
        len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        sum(failing), lost / max(1, word_chars), base_failed, kept, cleaned,
    )


_COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_failed_lines": "bigint",
    "lost_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
    "cleaned_text": "string",
}


def judge_documents(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Add the verdict on every row, the counts behind it and the text without its failing lines.

    Words end at ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` counts words in five-word
    windows that the text has at least twice. ``base_failed`` is true for
    fewer than ten words or over 20 % repeated words, ``kept`` is false then
    and where failing lines held over 30 % of the text. A null text counts as
    empty and is not kept. All rows come back, repeated ones included, and
    columns named like a new one are replaced. ``with_text=False`` leaves out
    ``cleaned_text``.
    """
    names = [c for c in _COLUMNS if with_text or c != "cleaned_text"]

    def start():
        def judge(rows):
            judged = list(zip(*map(_judge, rows[text].to_pylist()), strict=True)) or [[]] * len(_COLUMNS)
            return dict(zip(_COLUMNS, judged, strict=True))

        return judge

    return add_columns(docs, ", ".join(f"{c} {_COLUMNS[c]}" for c in names), start)
