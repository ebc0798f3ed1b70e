"""Which trigrams a text must hold for a regular expression to match it.

The answer is a Boolean query in the form "any of these sets, whole".  It is
necessary, not sufficient: texts that satisfy it are candidates to run the
expression on.  An expression such as ``[0-9a-f]+`` has no mandatory trigram.

Expressions are read piece by piece.  What a piece can't tell for sure, such as a
range, a class like ``\\d`` or a look-ahead, counts as unknown text, which only makes
the query weaker.  Expressions in verbose mode are not supported.
"""

from __future__ import annotations

import re

#: More ways than this to spell a part of an expression, and it counts as unknown text.
MAX_SPELLINGS = 32

#: Stands for text that is not known; no trigram reaches across it.
GAP = "\0"

ESCAPED = r"\\x[0-9A-Fa-f]{2}|\\."

#: Escaped characters, classes, flags, openings of groups, repeats, and single characters.
PIECE = re.compile(
    rf"{ESCAPED}|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?[a-z]+\)|\(\?(?:P<\w+>|<?[=!]|[a-z-]*:|>)|(?:[*+?]|\{{\d+(?:,\d*)?\}})[?+]?|.", re.DOTALL
)

NO_WIDTH = {"^", "$", r"\b", r"\B", r"\A", r"\Z"}
CONTROL = {r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\f": "\f", r"\v": "\v"}


def _character(piece: str) -> str:
    """The character that a piece stands for, or GAP."""
    if piece[0] != "\\":
        return piece
    if len(piece) == 4:
        return chr(int(piece[2:], 16))
    return CONTROL.get(piece, GAP if piece[1].isalnum() else piece[1])


def _members(characters: str) -> list[str]:
    """The characters of a class without its brackets, or GAP if it has a range or leaves characters out."""
    members = re.findall(f"{ESCAPED}|.", characters, re.DOTALL)
    found = [_character(member) for member in members]
    return [GAP] if members[0] == "^" or "-" in members[1:-1] or GAP in found else found


def _repeated(part: list[str], repeat: str) -> list[str]:
    if repeat[0] == "?":
        return ["", *part]
    exactly = re.match(r"\{(\d+)\}", repeat)
    return [part[0] * int(exactly[1])] if exactly and len(part) == 1 else [GAP]


def _spellings(pieces: list[str]) -> list[str]:
    """Every way to match the pieces up to the end of their group, with GAP where the text is open; takes them off the list, last first."""
    others, ways = [], [""]
    while pieces and (piece := pieces.pop()) != ")":
        if piece == "|":
            others, ways = others + ways, [""]
            continue
        if piece in NO_WIDTH or re.fullmatch(r"\(\?[a-z]+\)", piece):
            part = [""]
        elif piece[0] == "(":
            if piece == "(" and pieces[-1:] and pieces[-1][0] == "?":
                raise ValueError("conditions, comments and named references are not supported")
            part = _spellings(pieces)
            if piece[-1] in "=!":
                part = [GAP]
        elif piece[0] == "[" and len(piece) > 1:
            part = _members(piece[1:-1])
        else:
            part = [GAP if piece == "." else _character(piece)]
        if pieces and re.fullmatch(r"(?:[*+?]|\{\d+(?:,\d*)?\})[?+]?", pieces[-1]):
            part = _repeated(part, pieces.pop())
        if len(part) > MAX_SPELLINGS or len(ways) * len(part) > MAX_SPELLINGS:
            part = [GAP]
        ways = list(dict.fromkeys(way + p for way in ways for p in part))
    return others + ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which is whole in every text that matches; None without such a promise."""
    sets = set()
    for way in _spellings(PIECE.findall(pattern)[::-1]):
        runs = way.lower().split(GAP)
        sets.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if not all(sets):
        return None
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
