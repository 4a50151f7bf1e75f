-- The known spellings of each ticket category.
SELECT category, unnest(spellings) AS spelling
FROM (VALUES
    ('Adult', ['ADULT', 'VOLWASSENE', 'ADULTE']),
    ('Youth', ['YOUTH', 'JEUGD', 'JEUNE']),
    ('Senior', ['SENIOR', 'SENIOREN']),
    ('Invitation', ['INVITATION', 'UITNODIGING'])
) AS vocabulary(category, spellings)
