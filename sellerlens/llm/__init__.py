"""Operators that prepare text corpora for training language models.

    near_duplicates   groups of near-identical texts (b-bit MinHash)
    toxicity          toxic text found by compression against two dictionaries
    mixing            how often each document is used so sources meet token targets
    sharding          uniformly shuffled shards of exact size
    languages         language of a text from per-language n-gram filters
    token_files       compact binary files of token ids
    decontamination   benchmark passages found in (and cut from) training text
    url_templates     allow or block web addresses by host and path template
    chat              conversations rendered with turn marks, proven to read back
    quality           text quality from counting rules and a trained classifier
    ordering          running totals over a sorted table, split over many tasks
    jobs              the operators applied to the standard tables of a folder
"""
