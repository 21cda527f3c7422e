"""Operations that prepare text for training language models.

Each module holds one operation over a table of documents (or web pages):
what it computes, its parameters, and the function that applies it to a folder
of tables.
"""
