"""Operators for preparing training text at scale.

``mixing``, ``sharding``, ``secret_scan``, ``decontamination``, ``url_filter``,
``vector_dedup``, ``jaccard_join``, ``token_files``, ``toxicity``, ``line_dedup``,
``merkle``, ``collocations`` and ``neighbours`` each hold one operator; ``queries`` applies them to the tables of
a data folder.  Working tables go below the cluster's checkpoint folder.
"""
