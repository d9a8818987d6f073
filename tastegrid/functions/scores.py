"""Column expressions that convert scores to ranking keys, probabilities and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log, log1p, rint

from tastegrid.kernels.network import PAIRWISE_EPSILON
from tastegrid.kernels.ranking import QUANTIZATION_SCALE


def quantize_score(score: Column) -> Column:
    """Quantize a score to units of 1e-6, so floating-point summation order does not affect rankings."""
    return rint(score * QUANTIZATION_SCALE)


def sigmoid(score: Column) -> Column:
    """Map a score of any magnitude to a probability in [0, 1]."""
    return 1.0 / (1.0 + exp(-score))


def softplus(score: Column) -> Column:
    """Compute ``ln(1 + exp(score))`` without overflow."""
    return greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))


def cross_entropy(score: Column, positives: Column, negatives: Column) -> Column:
    """Compute the total binary cross-entropy for counts of positive and negative examples with the same score."""
    return positives * softplus(-score) + negatives * softplus(score)


def pairwise_loss(margin: Column) -> Column:
    """Compute the BPR loss (Rendle et al., 2009). ``margin`` is the positive score minus the sampled negative score."""
    return -log(sigmoid(margin) + PAIRWISE_EPSILON)
