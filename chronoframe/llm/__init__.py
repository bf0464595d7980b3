"""Preparing text corpora for language models: quality rules, personal data, repeats,
toxicity, near duplicates, licences, mixing, language and benchmark decontamination."""
