"""Text corpus preparation for language-model training. Nothing else in swelter depends on it."""
