SELECT * FROM city_ad_counts
