"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. They read only their documented columns, so other columns may have any name.

======================  =================================================================================
``licenses``            License detection using known sentences and rules about their order.
``extraction``          Main text extraction from web pages using per-host wrapper induction.
``quotations``          Conversation thread reconstruction from quoted text.
``quality``             Detection of documents whose characters or words are atypical for their language.
``decontamination``     Benchmark overlap detection using winnowing.
``order_minhash``       Near-duplicate document clustering by edit similarity.
``url_templates``       URL classification using rules and labeled path templates.
``fuzzy_lines``         Exact and fuzzy line deduplication.
``packing``             Best-fit packing into training sequences of several allowed lengths.
``token_counts``        Exact token counts, including for texts too long to encode in one call.
======================  =================================================================================

``queries`` runs the operators over a directory of tables. Nothing outside this package depends on it.
"""
