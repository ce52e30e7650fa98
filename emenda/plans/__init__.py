"""Query plan building blocks shared by the operators. All of them tolerate heavily skewed keys."""
