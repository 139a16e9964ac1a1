"""pitlane.llm: operators that prepare text for language-model training.

Each module holds one operator over a table of documents (an id column and a text column):

- ``secrets``: keys, tokens and other incompressible strings in sensitive places.
- ``exact_dedup``: one survivor per distinct text.
- ``quality``: hashed n-gram classifier trained with follow-the-regularised-leader.
- ``suffix_dedup``: long byte strings that repeat anywhere, removed through suffix indexes.
- ``sharding``: virtual slots and a versioned slot-to-shard map.
- ``simhash_dedup``: near duplicates by fingerprint distance.
- ``decontamination``: benchmark passages inside documents.
- ``token_counts``: token totals through word-length tables.
- ``toxicity``: misspelling-proof lexicon matches weighed by their context.
- ``bpe``: byte-level BPE encoding and decoding through a word automaton.
- ``url_filter``: pages let through or blocked by rules on host and path.
- ``hard_negatives``: similar vectors of other labels, found through segment summaries.
- ``collocations``: phrases whose words belong together, per language.

``queries`` applies each to the tables of a folder.
"""
