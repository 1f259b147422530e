"""Operations on text corpora for language-model training data.

Each module holds one operation with a general interface, and a job of
``(spark, data_dir)`` that applies it to a whole table.
"""
