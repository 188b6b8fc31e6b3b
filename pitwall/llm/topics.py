"""Coarse keyword-based topic classification, for mixing corpora that have no topic labels."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from pitwall.llm.words import to_letter_codes, hash_word_prefixes
from pitwall.llm.workers import map_texts

DEFAULT_TOPIC = "general"

# Keywords for each topic in English, German, French and Spanish.
TOPIC_KEYWORDS = {
    "business": "market price company investor revenue markt unternehmen marché entreprise mercado empresa",
    "computing": "software server password token database compiler passwort logiciel serveur servidor contraseña",
    "health": "patient disease doctor therapy symptoms krankheit arzt maladie médecin enfermedad médico",
    "legal": "license licensed copyright rights liability lizenz urheberrecht licence droits licencia derechos",
    "science": "theorem experiment hypothesis molecule physics forschung physik physique théorème física teorema",
    "sport": "championship league tournament football racing meisterschaft championnat tournoi campeonato torneo",
}


def classify_topic_by_keywords(
    spark: SparkSession, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keyword matches in ``text``, or ``general`` if nothing matches.

    Ties go to the topic listed first.
    """
    topics = [DEFAULT_TOPIC, *keywords]
    hashes_by_topic = [
        hash_word_prefixes(to_letter_codes(words.encode())).ravel()
        for words in keywords.values()
    ]
    keyword_hashes, first_indices = np.unique(
        np.concatenate(hashes_by_topic), return_index=True
    )
    topic_indices = np.repeat(
        np.arange(1, len(topics)), list(map(len, hashes_by_topic))
    )[first_indices]

    def classify(text: bytes) -> str:
        word_hashes = np.sort(hash_word_prefixes(to_letter_codes(text)).ravel())
        match_counts = np.searchsorted(
            word_hashes, keyword_hashes, side="right"
        ) - np.searchsorted(word_hashes, keyword_hashes)
        return topics[np.bincount(topic_indices, match_counts).argmax()]

    return map_texts(
        spark,
        lambda texts: pa.array(map(classify, texts.to_pylist()), pa.string()),
        "STRING",
    )
