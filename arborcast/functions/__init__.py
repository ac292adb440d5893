"""Column-expression builders: everything here returns a ``Column`` and stays in the JVM."""
