"""Complete jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame.

``text_jobs``, ``vector_jobs``, ``message_jobs`` and ``rpc_jobs`` are batch jobs;
``stream_jobs`` runs the streaming ones to completion and reads back what they published.
"""
