"""Score texts with a hierarchical Pitman-Yor bigram language model.

Based on Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes" (2006). In the
Chinese restaurant process representation, each context word has a restaurant whose customers are
the tokens that follow it. Each table adds one customer to a shared unigram restaurant with a
uniform base distribution. Seating arrangements are inferred by Gibbs sampling, and a token's
probability is its mean predictive probability over the retained samples.

The model grows with the corpus, and no part of it is broadcast or collected to the driver.
"""

from swelter.llm.pitman_yor.sampler import Prior
from swelter.llm.pitman_yor.scoring import score_texts

__all__ = ["Prior", "score_texts"]
