"""Jobs that prepare text for training language models.

They read the tables ``documents`` (doc_id, text, source), ``labels`` and
``pages``. Each module holds one operator with its own general interface;
``jobs`` applies the operators to whole tables.
"""
