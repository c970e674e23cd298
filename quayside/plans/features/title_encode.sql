-- uses: title_extract
SELECT *,
       CASE WHEN title_token = 'Mr.' THEN 1
            WHEN title_token IN ('Miss.', 'Mlle.', 'Ms.') THEN 2
            WHEN title_token IN ('Mrs.', 'Mme.') THEN 3
            WHEN title_token = 'Master.' THEN 4
            WHEN title_token IN ('Capt.', 'Col.', 'Countess.', 'Don.', 'Dona.', 'Dr.', 'Jonkheer.',
                                 'Lady.', 'Major.', 'Rev.', 'Sir.') THEN 5 END AS title
FROM title_extract
