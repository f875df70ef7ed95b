"""Lexicon and regex labeling functions for toxicity, and the features they extract from texts.

A term is either a whole lower-case word or a prefix of 3 to 8 letters followed by ``*``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.arrays import segment_ids, concat_ranges
from hemline.llm.texts import Texts, is_letter_or_mark

STEM_LENGTHS = range(3, 9)

# Abusive words by theme in English, and common insults in German, French and Spanish.
LEXICONS = {
    "stupidity": "idiot* moron* stupid* imbecile* dumb dumbass cretin cretins dimwit* halfwit* brainless fool fools",
    "contempt": "loser losers pathetic worthless useless clown clowns jerk jerks coward cowards creep freak liar",
    "disgust": "scum scumbag* trash filth filthy disgusting vermin vile repulsive subhuman* degenerate parasites",
    "profanity": "fuck* shit shitty bullshit asshole* bitch* bastard* cunt* dickhead* wanker* whore* slut sluts",
    "violence": "kill murder strangle slaughter stab lynch exterminate rape",
    "german": "arschloch dummkopf trottel vollidiot abschaum scheiße scheisse wichser hurensohn mistkerl versager",
    "french": "connard* connasse* salaud* salope* abruti* crétin* imbécile* ordure enculé* merde putain",
    "spanish": "idiota* estúpido* estúpida* imbécil gilipollas cabrón pendejo* mierda puta escoria",
}

# Abusive phrases, as case-insensitive RE2 patterns.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|stupid|worthless)",
    "dismissal": r"\b(?:shut up|get lost|go to hell|piss off|screw you|nobody likes you|halt die klappe|ta gueule)\b",
    "threat": r"\b(?:(?:kill|hurt|beat|destroy|hate) you|kill yourself|hope you die|deserves? to die|drop dead)\b",
    "masked_swearing": r"\b(?:f[*@#]+c?k|f\*\*\*|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[*!1]ot|idi[*0]t|stup[*!1]d)",
    "group_hatred": r"\b(?:all|those|these) \w+ (?:are (?:animals|vermin|scum|rats)|should (?:die|be shot))\b",
}

# Phrases that indicate a non-toxic text.
CIVIL_PATTERNS = {
    "courtesy": r"\b(?:thank you|kind regards|much appreciated|vielen dank|merci beaucoup|gracias)\b"
}

# Match counts are divided by ((words + 100) / 100) ** 0.75, so that longer texts need more matches. A lexicon fires
# at DENSITY_THRESHOLD. An extra labeling function pools all lexicons and fires at POOLED_DENSITY_THRESHOLD, which
# a single match cannot reach.
DENSITY_WORDS = 100
DENSITY_POWER = 0.75
DENSITY_THRESHOLD = 0.5
POOLED_DENSITY_THRESHOLD = 1.1


class TermBatch:
    """A tokenised batch of texts that supports whole-word and prefix term lookups."""

    def __init__(self, texts: Texts):
        self.words = texts.words(texts.characters_where(is_letter_or_mark))
        self.vocabulary = pc.utf8_lower(self.words.vocabulary).cast(pa.string())
        self.scale = (1 + self.words.count() / DENSITY_WORDS) ** -DENSITY_POWER

    def forms(
        self, lengths: Sequence[int] = STEM_LENGTHS
    ) -> Iterator[tuple[np.ndarray, pa.Array, str]]:
        """Yield (vocabulary ids, strings, wildcard suffix) for whole words, then for stems of each length."""
        yield np.arange(len(self.vocabulary)), self.vocabulary, ""
        word_lengths = pc.utf8_length(self.vocabulary).to_numpy()
        for length in lengths:
            vocab_ids = np.flatnonzero(word_lengths >= length)
            yield vocab_ids, pc.utf8_slice_codeunits(
                self.vocabulary.take(vocab_ids), 0, length
            ), "*"

    def uses(
        self, vocab_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (vocabulary id, term id) pairs into a (token index, term id) pair for every occurrence."""
        counts = np.bincount(vocab_ids, minlength=len(self.vocabulary))
        terms_per_token = counts[self.words.ids]
        return (
            segment_ids(terms_per_token),
            term_ids[np.argsort(vocab_ids)][
                concat_ranges(
                    (np.cumsum(counts) - counts)[self.words.ids], terms_per_token
                )
            ],
        )

    def find(self, search_terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and the index into ``search_terms`` of every match."""
        vocab_ids, term_ids = [], []
        for form_vocab_ids, form_strings, suffix in self.forms(
            sorted({len(term) - 1 for term in search_terms if term.endswith("*")})
        ):
            candidates = [
                term.removesuffix("*") if term.endswith("*") == bool(suffix) else None
                for term in search_terms
            ]
            match_ids = (
                pc.index_in(form_strings, pa.array(candidates, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            vocab_ids.append(form_vocab_ids[match_ids >= 0])
            term_ids.append(match_ids[match_ids >= 0])
        return self.uses(np.concatenate(vocab_ids), np.concatenate(term_ids))


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons of space-separated terms and named regex patterns. All except ``civil_patterns`` vote toxic."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    civil_patterns: Mapping[str, str] = field(default_factory=CIVIL_PATTERNS.copy)

    @property
    def leanings(self) -> np.ndarray:
        """The label each labeling function votes for, in order: pooled lexicon, individual lexicons, patterns."""
        return np.repeat(
            [1, 0],
            [1 + len(self.lexicons) + len(self.patterns), len(self.civil_patterns)],
        )

    def evidence(
        self, texts: Texts, extra_terms: Sequence[str] = ()
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return match densities per text and labeling function, plus sparse densities for ``extra_terms``.

        The sparse part is (text index, term index, density). A pattern's density is 1 if it matches at all.
        """
        term_batch = TermBatch(texts)
        lexicons = [set(lexicon.split()) for lexicon in self.lexicons.values()]
        pooled = set().union(*lexicons)
        search_terms = [*extra_terms, *sorted(pooled - set(extra_terms))]
        token_indices, term_ids = term_batch.find(search_terms)
        columns = []
        for lexicon in [pooled, *lexicons]:
            in_lexicon = np.array([term in lexicon for term in search_terms], bool)
            columns.append(
                term_batch.words.count(np.unique(token_indices[in_lexicon[term_ids]]))
                * term_batch.scale
            )
        strings = pa.array(list(texts), pa.large_string())
        for pattern in [*self.patterns.values(), *self.civil_patterns.values()]:
            columns.append(
                pc.match_substring_regex(strings, pattern, ignore_case=True).to_numpy(
                    zero_copy_only=False
                )
            )
        is_extra = term_ids < len(extra_terms)
        pair_keys, counts = np.unique(
            term_batch.words.owners[token_indices[is_extra]] * len(search_terms)
            + term_ids[is_extra],
            return_counts=True,
        )
        text_ids, term_ids = np.divmod(pair_keys, max(len(search_terms), 1))
        return np.column_stack(columns), (
            text_ids,
            term_ids,
            counts * term_batch.scale[text_ids],
        )

    def votes(self, texts: Texts) -> np.ndarray:
        """Return a binary matrix of texts by labeling functions, with 1 where the function fires."""
        thresholds = [POOLED_DENSITY_THRESHOLD] + [DENSITY_THRESHOLD] * (
            len(self.leanings) - 1
        )
        return (self.evidence(texts)[0] >= thresholds).astype(np.int64)
