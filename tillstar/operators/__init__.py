"""DataFrame-to-DataFrame transformations. None of them modifies a warehouse table.

Most are lazy. Those that reuse an intermediate result compute it eagerly and materialize it in the shared
folder; see :mod:`tillstar.sources.workspace`.
"""
