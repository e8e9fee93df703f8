"""Change data capture (CDC) jobs for order corrections and for client inserts, updates and deletes.

Changes may arrive out of order, in arbitrary batches, and more than once. Each job first appends a batch
to a journal and then recomputes the affected data. The jobs are therefore idempotent: replaying a batch,
after a failure or by mistake, does not change the result.
"""
