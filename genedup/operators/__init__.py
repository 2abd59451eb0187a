"""DataFrame -> DataFrame operators: pairs, profiles, domains, ontology, similarity, quality checks."""
