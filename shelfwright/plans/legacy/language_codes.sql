-- The Danish language names and their English translations.
SELECT * FROM (VALUES
    ('Fransk', 'French'), ('Dansk', 'Danish'), ('Engelsk', 'English'), ('Tysk', 'German'),
    ('Norsk', 'Norwegian'), ('Svensk', 'Swedish'), ('Spansk', 'Spanish'), ('Tjekkisk', 'Czech'),
    ('Slovensk', 'Slovenian'), ('Italiensk', 'Italian'), ('Engelsk++', 'English'),
    ('Tysk/Fransk', 'German/French'), ('Polsk', 'Polish'), ('Portugisisk', 'Portuguese'),
    ('Engelsk/japansk', 'English/Japanese'), ('Islandsk', 'Icelandic')
) codes(sprog, english)
