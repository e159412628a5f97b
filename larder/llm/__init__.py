"""Training-data operators: sharding, tokens, secrets, near-duplicates, language, mixing,
web archives, nearest neighbours and toxicity.

Each module holds one operator with its own general interface; `queries` applies them to the
tables of an input folder.
"""
