-- A function from a list of texts to their record hash.
lambda fields: sha256(array_to_string([coalesce(field, '<null>') FOR field IN fields], '||'))
