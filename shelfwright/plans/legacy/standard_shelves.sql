-- The standard shelves in order: the categories, then the regions by code.
SELECT *, false AS is_region FROM (VALUES
    (1, '5', 'Biografi/Erindringer/Historie'), (2, '6', 'Blandet indhold'), (3, '3', 'Fiktion'),
    (4, '4', 'Håndbog/Medicin/Sikkerhed'), (5, '1', 'Lærebog/Instruktion'), (6, '2', 'Område/Guide/Ekspedition')
) categories(place, label_name, full_name)
UNION ALL
SELECT 6 + n, '2.' || (n - 1), region, true FROM unnest([
    'Hele verden', 'Europa', 'Frankrig', 'Schweiz', 'Tyskland', 'Østrig', 'Italien', 'Grønland/Island/Arktis',
    'Norge', 'Sverige', 'Storbritanien', 'Spanien/Portugal', 'Asien', 'Australien/New Zealand/Antarktis',
    'Sydamerika', 'Nordamerika', 'Afrika', 'Tatra', 'Balkan', 'Andre', 'Everest', NULL
]) WITH ORDINALITY regions(region, n)
