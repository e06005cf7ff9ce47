"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: chat formatting, exact and near
deduplication, packing, pseudonyms for personal data, language identification, main-text
extraction, ranked search, toxicity scoring, subword encoding and embedding whitening.  ``queries`` applies
them to whole tables.
"""
