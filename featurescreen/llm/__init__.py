"""Operations of a training-data pipeline: deduplication, filtering, scoring, tokenising, packing.

Every operator takes a DataFrame and column names, reads whole rows and whole texts, and returns a
DataFrame. A null text counts as an empty one. Further columns of the input are ignored, so their
names can't clash with those of a result. Intermediate tables go to ``spark.checkpoint.dir``.
"""
