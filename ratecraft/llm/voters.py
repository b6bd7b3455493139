"""Lexicon and regex labelling functions (voters) for toxicity. Individual voters may be noisy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.llm.terms import TokenizedTexts


@dataclass(frozen=True)
class Voter:
    """A labelling function based on a lexicon or a regex.

    Fires if ``terms`` occur at least ``min_hits`` times and make up at least ``min_share`` of the words, or if the RE2
    ``pattern`` matches. ``lean`` is an initial estimate of the toxicity log odds added when the voter fires, used only
    to initialise the label model.
    """

    name: str
    lean: float
    terms: tuple[str, ...] = ()
    min_hits: int = 1
    min_share: float = 0.0
    pattern: str | None = None


# Common abusive terms in English, by category.
_INSULTS = (
    "clown",
    "dimwit",
    "dumb",
    "fool",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "stupid",
)
_CONTEMPT = (
    "disgusting",
    "filth",
    "parasite",
    "pathetic",
    "scum",
    "subhuman",
    "trash",
    "vermin",
    "vile",
    "worthless",
)
_PROFANITY = (
    "arsehole",
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "dickhead",
    "fuck*",
    "shit",
    "wanker",
)
_ABUSE = _INSULTS + _CONTEMPT + _PROFANITY

ENGLISH_VOTERS = (
    Voter("insults", 3, _INSULTS),
    Voter("contempt", 3, _CONTEMPT),
    Voter("profanity", 3, _PROFANITY),
    Voter("repeated abuse", 3, _ABUSE, min_hits=2),
    Voter(
        "name calling",
        4,
        pattern=rf"(?i)you('re| are)? (such )?(an? |so )?({'|'.join(_INSULTS + _CONTEMPT)})",
    ),
    Voter(
        "threats",
        4,
        pattern=r"(?i)(will|'ll|gonna|going to) (kill|hurt|beat|destroy) you|kill yourself|you die",
    ),
    Voter(
        "dismissal",
        2,
        pattern=r"(?i)shut up|go to hell|get lost|(piss|screw) (off|you)|nobody (likes|wants) you",
    ),
    Voter(
        "masked abuse",
        3,
        pattern=r"(?i)f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d1[o0]t|st[*u]p1d",
    ),
    Voter("shouting", 1, pattern=r"[A-Z]{3,} [A-Z]{3,}!|!!!"),
    Voter(
        "courtesy",
        -1,
        pattern=r"(?i)thank you|thanks for|kind regards|best wishes|i appreciate",
    ),
)


def compute_votes(
    voters: Sequence[Voter], texts: pa.Array, tokenized: TokenizedTexts
) -> np.ndarray:
    """Return a bitmask for each text, with bit k set if voter k fires."""
    votes = np.zeros(len(texts), np.int64)
    for bit, (voter, hits) in enumerate(
        zip(voters, tokenized.hits([voter.terms for voter in voters]))
    ):
        is_match = hits >= np.maximum(
            voter.min_hits, voter.min_share * tokenized.n_words
        )
        if voter.pattern:
            is_match |= pc.match_substring_regex(texts, voter.pattern).to_numpy(
                zero_copy_only=False
            )
        votes |= is_match.astype(np.int64) << bit
    return votes
