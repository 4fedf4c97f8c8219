"""Operations that turn a table of documents into language-model training data.

Every module holds one operation: a general operator on DataFrames, and a function of
(spark, source folder) that applies it to the whole ``documents`` table.
"""
