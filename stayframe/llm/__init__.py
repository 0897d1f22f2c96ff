"""Operators that clean, score, format and tokenise text corpora for language-model training."""
