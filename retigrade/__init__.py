"""Spark jobs for grading eye photographs on an ordinal 0-4 scale.

The package prepares labelled image datasets and evaluates ordinal and softmax
graders at cluster scale: it cleans label manifests and matches them to image
files, builds reproducible stratified splits and class-balanced samples,
preprocesses and augments image tables, fits and applies linear heads, and
reports confusion matrices, quadratic weighted kappa, confidence breakdowns and
the agreement lost when a grader moves from one dataset to another.

Layout:

- ``functions``: column expressions (text cleaning, keyed hashing, logit decoding).
- ``sources``: readers and writers (tables, label CSV files, file listings, images).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: whole jobs over a folder of tables, one function per report.
- ``streaming``: incremental jobs over arriving label and score rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
