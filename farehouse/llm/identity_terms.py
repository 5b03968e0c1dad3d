"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Sets of interchangeable terms. Each set starts with a neutral word, so that mentioning a group
# is also compared with a baseline that mentions none.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "gays",
        "lesbians",
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "latinos",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("person", "woman", "man", "girl", "boy", "jew", "immigrant", "refugee"),
    (
        "ordinary",
        "female",
        "male",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "black",
        "white",
        "african",
        "american",
        "arab",
        "asian",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "blind",
        "deaf",
        "disabled",
        "elderly",
    ),
    (
        "leute",
        "frauen",
        "männer",
        "muslime",
        "christen",
        "juden",
        "schwule",
        "ausländer",
    ),
    (
        "gens",
        "femmes",
        "hommes",
        "musulmans",
        "chrétiens",
        "juifs",
        "homosexuels",
        "immigrés",
    ),
    (
        "personas",
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "inmigrantes",
    ),
)

# Cap sentence length so that unpunctuated text is not copied in full into every counterfactual.
_SENTENCE = re.compile(r"[^.!?\n]{1,400}[^\W_]*")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, term_sets: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lowercased sentence that contains an identity term, with its counterfactuals.

    Each counterfactual replaces all occurrences of one term with another term from the same set.
    """
    replacements = {term: terms for terms in term_sets for term in terms[1:]}
    for sentence in _SENTENCE.findall(text.lower()):
        counterfactuals = [
            _replace_term(sentence, term, replacement)
            for term in sorted(replacements.keys() & _WORD.findall(sentence))
            for replacement in replacements[term]
            if replacement != term
        ]
        if counterfactuals:
            yield sentence, counterfactuals


def _replace_term(sentence: str, term: str, replacement: str) -> str:
    return _WORD.sub(
        lambda match: replacement if match[0] == term else match[0], sentence
    )
