-- uses: geo
SELECT product_name, price, purchase_dt, category, ip_address, dt, country FROM resolved
