"""Column expressions for strict parsing, text serialization and modularity gain.

Arithmetic is written as SQL strings throughout the library. A string takes one JVM call, while a
tree of ``Column`` operators takes several per node, which adds up in iterative jobs.
"""
