SELECT license, url, replace(clause, 'LINK', '<a rel="license" href="' || url || '">') AS clause
FROM (
    SELECT license, 'https://licenses.example.org/' || code || '/2.0/' AS url,
        'is licensed under a LINK' || name || ' 2.0 Generic License</a>' AS clause
    FROM (VALUES
        (1, 'by-nc-sa', 'Attribution-NonCommercial-ShareAlike'),
        (2, 'by-nc', 'Attribution-NonCommercial'),
        (3, 'by-nc-nd', 'Attribution-NonCommercial-NoDerivatives'),
        (4, 'by', 'Attribution'),
        (5, 'by-sa', 'Attribution-ShareAlike'),
        (6, 'by-nd', 'Attribution-NoDerivatives')
    ) AS generic(license, code, name)
    UNION ALL VALUES
        (0, '', 'is All Rights Reserved'),
        (7, 'https://licenses.example.org/unrestricted/',
            'has LINKno known copyright restrictions</a>'),
        (8, 'https://licenses.example.org/government/',
            'is LINKa United States Government Work</a>')
)
