SELECT ((collect_user * 20000 + click_user) // nullif(2 * click_user, 0)) / 100 AS click_to_collect,
    ((cart_user * 20000 + collect_user) // nullif(2 * collect_user, 0)) / 100 AS collect_to_cart,
    ((buy_user * 20000 + cart_user) // nullif(2 * cart_user, 0)) / 100 AS cart_to_buy,
    ((buy_user * 20000 + click_user) // nullif(2 * click_user, 0)) / 100 AS overall_conversion
FROM $funnel_users
