"""Corpus operators for language-model training data.

Each module holds one operator from DataFrame to DataFrame: packing, secret scans,
URL rules, licence detection, near-duplicate grouping, chat formatting, ranked
search, token counts, language identification, benchmark overlap, conversation tries,
repeated passages and periodic runs.  ``jobs`` applies them to a folder of tables.
"""
