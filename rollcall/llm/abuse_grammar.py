"""A weighted grammar for detecting abusive clauses, composed from five transducers.

A lexicon maps words to token classes. The insult, threat and target transducers rewrite class patterns
to ``ABUSE``; the negation and reported-speech transducers downweight matches that are negated or
quoted. A clause's score is the sum of its match weights, so the same word scores 3 in "you are an
idiot", 1 in "what an idiot" and 0.25 in "he is not an idiot".
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from rollcall.llm.transducers import Transducer

SYMBOLS = range(15)
WORD, INSULT, INTENSIFIER, INTENT, HARM, TARGET, VICTIM, NEGATION, REPORT = SYMBOLS[:9]
QUOTE, PAUSE, STOP, LINE_END, THREAT, ABUSE = SYMBOLS[9:]

# Words and punctuation for each class, in English, German, French and Spanish. Training adds more insults.
_WORDS_BY_CLASS = {
    INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag
        stupid arschloch dummkopf trottel abruti connard salaud estúpido gilipollas idiota imbécil""",
    INTENSIFIER: "absolute complete damn filthy fucking total utter verdammter putain maldito",
    INTENT: "i'll we'll will gonna going should werde werden vais allons voy vamos",
    HARM: "hurt kill murder rape shoot stab strangle erschießen töten umbringen tuer matar",
    TARGET: "you you're your bist ihr toi vous eres tú usted",
    VICTIM: "yourself yourselves dich euch te",
    NEGATION: "ain't aren't don't isn't never not wasn't won't wouldn't kein keine nicht jamais pas no nunca",
    REPORT: "called calls claimed claims said says shouted told wrote nannte sagte traité dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber sondern mais pero sino",
    STOP: ". ! ? ;",
}
_TOKEN = re.compile(r"""\w+(?:'\w+)*|["“”„«»,.!?;\n]""")
_SCOPE_TERMINATORS = (PAUSE, STOP, LINE_END)

INTENSIFIED = 1.5
AIMED = 3.0
THREATENED = 4.0
NEGATED = 0.25
REPORTED = 0.3
# Maximum number of words allowed between the parts of a pattern.
_SCOPE_WINDOW_WORDS = 3
_WORD_CACHE_SIZE = 200_000


def _insult_rule(intensified: bool, symbol: int) -> tuple[bool, int, float]:
    if symbol == INSULT:
        return False, ABUSE, INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_rule(intent_left: int, symbol: int) -> tuple[int, int, float]:
    """Rewrite ``HARM`` to ``THREAT`` when it falls within the scope of a preceding ``INTENT`` token."""
    if symbol == HARM and intent_left:
        return 0, THREAT, 1.0
    return _update_remaining_scope(intent_left, symbol, INTENT), symbol, 1.0


def _target(state: tuple[int, int], symbol: int) -> tuple[tuple[int, int], int, float]:
    """Upweight insults preceded or followed by a target, and rewrite targeted threats to ``ABUSE``."""
    prev_symbol, remaining_scope = state
    if (prev_symbol, symbol) in (
        (THREAT, TARGET),
        (THREAT, VICTIM),
        (VICTIM, THREAT),
        (HARM, VICTIM),
    ):
        return (WORD, 0), ABUSE, THREATENED
    if (prev_symbol, symbol) == (TARGET, ABUSE):
        return state, ABUSE, AIMED
    if (prev_symbol, symbol) == (ABUSE, TARGET):
        return (TARGET, _SCOPE_WINDOW_WORDS + 1), ABUSE, AIMED - 1
    if symbol in (TARGET, VICTIM, THREAT, HARM, ABUSE):
        return (symbol, 1 if symbol == HARM else _SCOPE_WINDOW_WORDS + 1), symbol, 1.0
    remaining_scope = _update_remaining_scope(remaining_scope, symbol, opener=None)
    return (prev_symbol if remaining_scope else WORD, remaining_scope), symbol, 1.0


def _negation_rule(negation_left: int, symbol: int) -> tuple[int, int, float]:
    weight = NEGATED if symbol == ABUSE and negation_left else 1.0
    return _update_remaining_scope(negation_left, symbol, NEGATION), symbol, weight


def _reported_speech_rule(
    state: tuple[bool, bool], symbol: int
) -> tuple[tuple[bool, bool], int, float]:
    """Downweight abuse after a reporting verb in the same clause, or in a quotation (until its closing quote or line end)."""
    is_reported, is_quoted = state
    weight = REPORTED if symbol == ABUSE and (is_reported or is_quoted) else 1.0
    is_reported = symbol == REPORT or is_reported and symbol not in (STOP, LINE_END)
    return (
        (is_reported, symbol != LINE_END and is_quoted != (symbol == QUOTE)),
        symbol,
        weight,
    )


def _update_remaining_scope(
    remaining_scope: int, symbol: int, opener: int | None
) -> int:
    """Return the remaining scope length after ``symbol``. Only unclassified words decrement it."""
    if symbol == opener:
        return _SCOPE_WINDOW_WORDS + 1
    return (
        0
        if symbol in _SCOPE_TERMINATORS
        else max(remaining_scope - (symbol == WORD), 0)
    )


def compose_grammar() -> Transducer:
    rules = (
        (False, _insult_rule),
        (0, _threat_rule),
        ((WORD, 0), _target),
        (0, _negation_rule),
        ((False, False), _reported_speech_rule),
    )
    return reduce(
        Transducer.compose,
        (
            Transducer.from_rule(initial_state, rule, len(SYMBOLS))
            for initial_state, rule in rules
        ),
    )


def tokenize(text: str) -> list[str]:
    """Split text into lowercase word and punctuation tokens."""
    return _TOKEN.findall(_normalize_text(text))


def _normalize_text(text: str) -> str:
    # The dotted capital I is the only letter that gets longer when lowercased, which would shift offsets.
    return text.replace("İ", "i").replace("’", "'").lower()


class Lexicon(dict):
    """Map tokens to classes. A word with no predefined class is an insult if it matches a learned insult or stem."""

    def __init__(self, insults: Iterable[str] = (), stems: Iterable[str] = ()):
        predefined_symbols = {
            token: symbol
            for symbol, tokens in _WORDS_BY_CLASS.items()
            for token in tokens.split()
        }
        self._listed = (
            dict.fromkeys(insults, INSULT) | predefined_symbols | {"\n": LINE_END}
        )
        self._stems = frozenset(stems)
        self._stem_lengths = sorted(set(map(len, self._stems)))

    def __missing__(self, token: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        has_insult_stem = any(
            token[:length] in self._stems
            for length in self._stem_lengths
            if length < len(token)
        )
        self[token] = symbol = self._listed.get(
            token, INSULT if has_insult_stem else WORD
        )
        return symbol


def match_clauses(
    text: str, lexicon: Lexicon, grammar: Transducer
) -> tuple[int, list[tuple[int, int, float]]]:
    """Return the token count and a ``(start, end, score)`` tuple for each abusive clause."""
    symbols = bytes(map(lexicon.__getitem__, tokenize(text)))
    clauses = []
    if INSULT in symbols or HARM in symbols:
        start, score = None, 0.0
        for token, (output, weight) in zip(
            _TOKEN.finditer(_normalize_text(text)), grammar.run(symbols)
        ):
            start = token.start() if start is None else start
            if output == ABUSE:
                score += weight
            elif output in (STOP, LINE_END):
                if score:
                    clauses.append((start, token.start(), score))
                start, score = None, 0.0
        if score:
            clauses.append((start, len(text), score))
    return len(symbols), clauses
