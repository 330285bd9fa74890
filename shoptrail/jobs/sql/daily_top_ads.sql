SELECT * FROM leading_ads
