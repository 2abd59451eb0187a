-- Each gene's distinct non-electronic terms per branch.
SELECT DISTINCT entrez_id, ontology, term FROM __load_branch_annotations__ a
WHERE evidence IS NULL OR evidence <> 'IEA'
