"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

The input is one symbol per token: its lexicon class. The first two transducers rewrite symbols to
matches; the others tag and reweight them. Weights are multiplied along a path and summed over a clause's
distinct matches, so "you are an idiot" scores far higher than "you are not an idiot".
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import product

import ahocorasick

# Seed lexicon for each token class, available without training. Covers English, German, French and Spanish.
SEED_WORDS = {
    "abuse": (
        "asshole assholes bastard bastards bitch cretin degenerate dimwit disgusting dumb dumbass halfwit idiot "
        "idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid vermin worthless "
        "abschaum arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud "
        "estúpida estúpido gilipollas idiota imbécil"
    ),
    "violence": (
        "beat burn destroy hang hurt kill lynch murder punch rape shoot stab strangle "
        "erschießen töten umbringen buter égorger tuer apuñalar matar mataré"
    ),
    "intent": "deserve deserves going gonna hope ll must shall should want will werde werden allons vais vamos voy",
    "target": "him her them u ur you your yourself yourselves dich dir du euch toi tu vous eres te tú usted",
    "negator": "'t ’t cannot hardly neither never no nobody nor not kein keine nicht nie jamais pas nunca",
    "reporter": (
        "according alleged called claimed claims quoted reported said says shouted told wrote "
        "nannte sagte schrieb déclaré dit écrit dijo escribió llamó"
    ),
    "quote": '" « » “ ” „',
    "pause": ", :",
    "stop": ". ! ? ;",
}

# A token is a sequence of letters, the suffix of a contraction such as "isn't", a punctuation mark or a newline.
_TOKEN = re.compile(r"[^\W\d_]+|(?<=n)['’]t\b|[\"«»“”„,:.!?;\n]")

# Maximum distance in tokens between an intent word, negator or target and the match it modifies.
_SCOPE_WINDOW = 4

STEM_LENGTHS = (4, 5, 6)
STEM_WILDCARD = "*"

Symbol = tuple[str, ...]
Arc = tuple[Hashable, Symbol, float]

_MATCH_TYPES = ("insult", "threat", "violent")
_CLAUSE_TERMINATORS = (("stop",), ("line",))
PATTERNS: tuple[Symbol, ...] = tuple(
    (match_type, *filter(None, tags))
    for match_type, *tags in product(
        _MATCH_TYPES, ("", "negated"), ("", "reported"), ("", "targeted")
    )
)


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``rule`` is the transition function from a state and symbol to an arc."""

    start: Hashable
    rule: Callable[[Hashable, Symbol], Arc]
    _arcs: dict = field(default_factory=dict, repr=False)

    def arc(self, state: Hashable, symbol: Symbol) -> Arc:
        """Return the next state, output symbol and weight. Arcs are computed lazily and cached."""
        if (state, symbol) not in self._arcs:
            self._arcs[state, symbol] = self.rule(state, symbol)
        return self._arcs[state, symbol]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``second``."""

        def transition(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = second.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, second.start), transition)


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    return (state, ("insult",), 0.7) if symbol == ("abuse",) else (state, symbol, 1.0)


def _update_scope(remaining: int, symbol: Symbol, trigger: str) -> int:
    return (
        _SCOPE_WINDOW
        if symbol == (trigger,)
        else (
            0 if symbol in (*_CLAUSE_TERMINATORS, ("pause",)) else max(remaining - 1, 0)
        )
    )


def _threat_transition(intent: int, symbol: Symbol) -> Arc:
    """Label a violence verb as ``threat`` within the scope of an intent word, and as ``violent`` otherwise."""
    next_scope = _update_scope(intent, symbol, "intent")
    if symbol != ("violence",):
        return next_scope, symbol, 1.0
    return (
        (next_scope, ("threat",), 0.7) if intent else (next_scope, ("violent",), 0.05)
    )


def _negation_transition(scope: int, symbol: Symbol) -> Arc:
    next_scope = _update_scope(scope, symbol, "negator")
    return (
        (next_scope, (*symbol, "negated"), 0.1)
        if scope and symbol[0] in _MATCH_TYPES
        else (next_scope, symbol, 1.0)
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Tag matches as ``reported`` after a reporting verb in the same clause, or in quotes opened on the same line."""
    after_verb, in_quotes = state
    if symbol[0] in _MATCH_TYPES and (after_verb or in_quotes):
        return state, (*symbol, "reported"), 0.2
    after_verb = (
        symbol == ("reporter",) or after_verb and symbol not in _CLAUSE_TERMINATORS
    )
    return (
        (after_verb, symbol != ("line",) and in_quotes != (symbol == ("quote",))),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Tag targeted clauses on their terminator, since a target may appear before or after its match."""
    target_scope, match_scope, is_targeted = state
    if symbol in _CLAUSE_TERMINATORS:
        return (
            ((0, 0, False), (*symbol, "targeted"), 3.0)
            if is_targeted
            else ((0, 0, False), symbol, 1.0)
        )
    is_target = symbol == ("target",)
    is_match = symbol[0] in _MATCH_TYPES
    is_targeted = (
        is_targeted
        or (is_target and match_scope > 0)
        or (is_match and target_scope > 0)
    )
    target_scope = _SCOPE_WINDOW if is_target else max(target_scope - 1, 0)
    match_scope = _SCOPE_WINDOW if is_match else max(match_scope - 1, 0)
    return (target_scope, match_scope, is_targeted), symbol, 1.0


def compose_grammar() -> Transducer:
    return (
        Transducer(None, _insult_transition)
        .compose(Transducer(0, _threat_transition))
        .compose(Transducer(0, _negation_transition))
        .compose(Transducer((False, False), _reported_speech_transition))
        .compose(Transducer((0, 0, False), _target_transition))
    )


def get_stems(word: str) -> list[str]:
    """Return a word's prefix stems in the lexicon's wildcard format, longest first."""
    return [word[:n] + STEM_WILDCARD for n in reversed(STEM_LENGTHS) if n <= len(word)]


class ClauseMatcher:
    """Applies the grammar to texts. ``abuse`` maps abusive words, and stems ending in ``*``, to their weights."""

    def __init__(self, abuse: Mapping[str, float]):
        seed_entries = {
            word: ((token_class,), 1.0)
            for token_class, words in SEED_WORDS.items()
            for word in words.split()
        }
        learned_entries = {
            entry: (("abuse",), weight) for entry, weight in abuse.items()
        }
        self._lexicon = {**seed_entries, **learned_entries, "\n": (("line",), 1.0)}
        self._grammar = compose_grammar()
        self._triggers = ahocorasick.Automaton()
        for entry, (symbol, _) in self._lexicon.items():
            if symbol in (("abuse",), ("violence",)):
                self._triggers.add_word(entry.removesuffix(STEM_WILDCARD), entry)
        self._triggers.make_automaton()
        self._stem_starts = {
            entry[: STEM_LENGTHS[0]] for entry in abuse if entry.endswith(STEM_WILDCARD)
        }

    def _may_match(self, text: str) -> bool:
        """Check for any abusive or violent token. Most texts have none and can skip tokenization."""
        for last, entry in self._triggers.iter(text):
            first = last - len(entry.removesuffix(STEM_WILDCARD)) + 1
            if not text[first - 1].isalpha() and (
                entry.endswith(STEM_WILDCARD) or not text[last + 1].isalpha()
            ):
                return True
        return False

    def _look_up(self, token: str) -> tuple[Symbol, float]:
        entry = self._lexicon.get(token)
        if entry is None and token[: STEM_LENGTHS[0]] in self._stem_starts:
            entry = next(filter(None, map(self._lexicon.get, get_stems(token))), None)
        return entry or (("word",), 1.0)

    def clauses(self, text: str) -> Iterator[tuple[Symbol, float]]:
        """For each clause with new matches, yield the pattern of the highest-weighted one and the clause weight.

        Each word counts once per pattern, so repeated lines cannot inflate the score of one ambiguous word.
        """
        text = f"\n{text.lower()}\n"
        if not self._may_match(text):
            return
        state, matches, seen = self._grammar.start, {}, set()
        for token in _TOKEN.finditer(text):
            symbol, token_weight = self._look_up(token[0])
            state, output, arc_weight = self._grammar.arc(state, symbol)
            if output[0] in _MATCH_TYPES:
                matches[token[0], output] = arc_weight * token_weight
            elif matches and symbol in _CLAUSE_TERMINATORS:
                tagged_matches = {
                    (word, pattern + output[1:]): weight
                    for (word, pattern), weight in matches.items()
                }
                if new_matches := {
                    match: weight
                    for match, weight in tagged_matches.items()
                    if match not in seen
                }:
                    yield max(new_matches, key=new_matches.get)[1], sum(
                        new_matches.values()
                    ) * arc_weight
                seen.update(new_matches)
                matches = {}
