"""A weighted finite-state grammar for detecting abusive clauses.

Five small weighted transducers read and rewrite word classes; weights multiply along a path.
They compose into one deterministic transducer, whose arcs indicate whether a clause ends at a
word and what its weight is.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

# Input word classes, followed by the two clause types that the transducers emit.
SYMBOLS = range(14)
(
    WORD,
    STOP,
    PAUSE,
    QUOTE,
    LINK,
    STRESS,
    PERSON,
    INTENT,
    NEGATOR,
    REPORTING,
    SLUR,
    VIOLENCE,
) = SYMBOLS[:12]
INSULT, THREAT = SYMBOLS[12:]

# Punctuation and function words of English, German, French and Spanish, by class.
_WORDS_BY_CLASS = {
    STOP: ". ! ? ;",
    PAUSE: ", : ( )",
    QUOTE: '" “ ” „ « »',
    LINK: """a an the am are is was were be to re s m all
        ein eine bist ist sind seid un une es est êtes una eres sois""",
    STRESS: """absolute complete damn fucking really so such total utter very
        echt sehr verdammter sale tellement très maldito muy tan""",
    PERSON: """you your yourself he him she her they them
        du dich ihr euch tu te toi vous tú usted ustedes""",
    INTENT: "will ll gonna going should shall werde werden vais allons voy vamos",
    NEGATOR: """not no never nobody nor t cannot
        nicht kein keine nie niemals pas jamais aucun nunca jamás""",
    REPORTING: """said says wrote writes claimed called shouted told quoted reported alleged
        sagte schrieb nannte dit écrit dijo escribió llamó""",
    VIOLENCE: """kill murder shoot stab strangle hurt torture
        töten umbringen erschießen tuer égorger matar apuñalar""",
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
WORD_CLASSES["\n"] = STOP

# Common abusive terms: weak evidence on their own, but sufficient when they target a person.
KNOWN_SLURS = dict.fromkeys(
    """asshole bastard bitch dumb fool idiot idiots imbecile jerk loser losers moron morons scum
    stupid worthless arschloch dummkopf trottel abruti connard crétin estúpido idiota
    imbécil""".split(),
    0.25,
)

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, input) -> (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def transition(state: tuple, symbol: int) -> Arc:
        first_state, intermediate_symbol, first_weight = first.arc(state[0], symbol)
        second_state, output_symbol, second_weight = second.arc(
            state[1], intermediate_symbol
        )
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


def _insult_transition(stressed: bool, symbol: int) -> Arc:
    """Tag an abusive term as an insult, upweighted after an intensifier ("such a", "utter")."""
    if symbol == SLUR:
        return False, INSULT, 1.5 if stressed else 1.0
    return symbol == STRESS or (stressed and symbol == LINK), symbol, 1.0


def _threat_transition(seen: frozenset, symbol: int) -> Arc:
    """Emit a threat when intent, violence and a person co-occur, in any language's word order.

    Violence followed by a person, without intent ("kill you"), gets a lower weight.
    """
    if symbol not in (INTENT, VIOLENCE, PERSON):
        return seen if symbol in (LINK, STRESS, NEGATOR) else frozenset(), symbol, 1.0
    # A person before the intent is the subject, not the target: "you should kill the process".
    next_seen = frozenset([INTENT]) if symbol == INTENT else seen | {symbol}
    if len(next_seen) == 3:
        return frozenset(), THREAT, 2.0
    if symbol == PERSON and VIOLENCE in seen:
        return frozenset(), THREAT, 0.5
    return next_seen, symbol, 1.0


def _target_transition(aimed: bool, symbol: int) -> Arc:
    """Upweight insults that target a person, such as "you idiot" or "she is a fool"."""
    if symbol == INSULT:
        return aimed, symbol, 4.0 if aimed else 1.0
    return (
        symbol == PERSON or (aimed and symbol in (LINK, STRESS, NEGATOR)),
        symbol,
        1.0,
    )


def _negation_transition(denied: bool, symbol: int) -> Arc:
    """Heavily downweight a negated clause; unrelated words or punctuation end the negation."""
    if symbol in (INSULT, THREAT):
        return False, symbol, 0.05 if denied else 1.0
    in_scope = symbol in (LINK, STRESS, PERSON, INTENT, VIOLENCE)
    return symbol == NEGATOR or (denied and in_scope), symbol, 1.0


def _reported_speech_transition(state: str, symbol: int) -> Arc:
    """Downweight reported speech until the end of the quote or sentence."""
    if symbol in (INSULT, THREAT):
        return state, symbol, 1.0 if state == "own" else 0.1
    if symbol == STOP or (symbol == QUOTE and state == "quoted"):
        return "own", symbol, 1.0
    transitions = {("own", REPORTING): "reported", ("reported", QUOTE): "quoted"}
    return transitions.get((state, symbol), state), symbol, 1.0


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(frozenset(), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(False, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


def build_transition_table() -> list[list[tuple[int, float]]]:
    """Compile the cascade into ``table[state][symbol] = (next state, weight)``, from state 0.

    The weight is that of the clause ending on the arc, or 0 if no clause ends there. `STOP` always
    resets to state 0, so sentences can be processed independently.
    """
    transducer = reduce(compose, CASCADE)
    states, table = [transducer.start], []
    for state in states:
        table.append(row := [])
        for symbol in SYMBOLS[:INSULT]:
            next_state, output_symbol, weight = transducer.arc(state, symbol)
            if next_state not in states:
                states.append(next_state)
            row.append(
                (
                    states.index(next_state),
                    weight if output_symbol in (INSULT, THREAT) else 0.0,
                )
            )
    return table
