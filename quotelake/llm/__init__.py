"""Operations that prepare text, page and vector corpora for model training.

Each module holds one operation with its own DataFrame interface; ``queries``
applies them to a folder of corpus tables.
"""
