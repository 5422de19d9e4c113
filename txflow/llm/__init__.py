"""Operators that prepare training text: sharding, packing, decontamination,
language-model scoring, quality rules, de-duplication, language
identification and chat repair."""
