"""PII detection and redaction.

Regex patterns match the canonical formats. A character-level BiLSTM-CRF also runs on every text
to detect what the patterns miss: mistyped card numbers, national phone formats, obfuscated email
addresses, IPv6 addresses and access tokens.
"""

from swelter.llm.pii.patterns import KINDS, PATTERN_KINDS, Span
from swelter.llm.pii.tagger import Tagger, learn_tagger, train_tagger

__all__ = ["KINDS", "PATTERN_KINDS", "Span", "Tagger", "learn_tagger", "train_tagger"]
